"""License notices that are wrapped over several lines, against a plain search through all runs of words."""

import random

import pytest

from uploadpulse.llm import license_scan, queries

BSD = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
MPL = " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this"
MIT = "# Permission is hereby granted, free\n# of charge, to any person\n# obtaining a copy of this software"


@pytest.mark.parametrize(("text", "label"), [(BSD, "bsd"), (MPL, "mpl-2.0"), (MIT, "mit-notice"), ("All rights\nreserved", "all-rights-reserved")])
def test_wrapped_notices(spark, tmp_path, text, label):
    docs = [(1, f"Some file\n\n{text}\nmore"), (2, "Some file"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert {row.doc_id: row.labels for row in queries.license_labels(spark, str(tmp_path)).collect()} == {1: label, 2: "", 3: ""}


def test_matches_equal_a_plain_search():
    # Made-up texts of notice words and a few others, broken into lines anywhere.
    rng = random.Random(4)
    notices = license_scan.order_notices(license_scan.NOTICES, {}, 0.8)
    matches = 0
    for _ in range(600):
        words = []
        for _ in range(rng.randint(1, 4)):
            notice = license_scan.words_of(rng.choice(list(license_scan.NOTICES.values())))
            words += [word for word in notice if rng.random() < 0.93] + [b"other"] * rng.randint(0, 25)
            words.insert(rng.randrange(len(words) + 1), b"x")
        folded = b"".join(word + rng.choice([b" ", b" ", b" ", b"\n"]) for word in words)
        blocks = [set(line.split()) for line in folded.split(b"\n")]
        expected = {}
        for notice in notices:
            runs = [set(words[i:i + notice.span]) for i in range(len(words))]
            most = max(len(block & set(notice.words)) for block in blocks + runs)
            if most >= notice.needed:
                expected[notice.label] = pytest.approx(most / len(notice.words))
        found = license_scan.best_matches(folded, words, notices)
        assert {label: share for label, (share, _) in found.items()} == expected
        matches += len(expected)
    assert matches > 300
