"""The corpus operators applied to a folder of tables, one function for each query.

Each function reads its whole table and returns one row for each document,
page or result, with the columns that its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uploadpulse.llm import (conversation_repair, jaccard_join, language_id, license_scan, line_dedup, mixing, piece_transducer, quality_rules, sharding, token_count,
                             top_k, url_filter, whitening)
from uploadpulse.llm.common import count_words, cut_lineage, table

#: Rules for parts of hosts; the longest fitting one decides.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: A host is listed if one of these words is a part of its name.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
LICENSE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
SOURCE_WEIGHTS = (3, 1, 2)
STATISTICS = ("mean_word", "symbol_share", "dup_line_share", "repeat_share", "n_words")
PIECE_MODEL = "piece_bpe_32k.model"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector: query_id, rank, vec_id, score."""
    vectors = table(spark, folder, "embeddings").where(top_k.usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    found = top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out (not learned from), lang_pred, score, ambiguous."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = language_id.fit(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, equal texts together: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"), F.xxhash64("text").alias("same_text"))
    placed = sharding.assign_shards(docs, "same_text", "size", "doc_id", 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of 1.5 times all words takes each document: doc_id, size, source_size, target, taken (words), copies."""
    rows = cut_lineage(table(spark, folder, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size")))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS) + 1)
    sources = cut_lineage(rows.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", weight))
    mixed = mixing.mix(rows, mixing.reshare(sources, 1.5, 2.0), "doc_id")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: page_id, host, path, rule, verdict, listed (the host is on the list of unwanted hosts)."""
    host, path = url_filter.split_url(F.col("url"))
    pages = table(spark, folder, "pages").select("page_id", host.alias("host"), path.alias("path"))
    unwanted = F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))
    cascade = url_filter.FilterCascade(pages.select(F.col("host").alias("key")).distinct().withColumn("listed", unwanted))
    judged = pages.withColumns({"rule": url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES), "listed": cascade.contains(F.col("host"))})
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair]), F.col("rule"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without runs of lines that occurred before: doc_id, text, n_removed_lines."""
    return line_dedup.remove_repeated_runs(table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles: doc_id, n_shingles, component_id (the group's smallest doc_id)."""
    return jaccard_join.jaccard_components(table(spark, folder, "documents"), "doc_id", "text", width=4, percent=85)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    words = sorted({word for notice in license_scan.NOTICES.values() for word in license_scan.words_of(notice)})
    notices = license_scan.order_notices(license_scan.NOTICES, license_scan.document_counts(F.col("text"), words, docs), 0.8)
    found = docs.select("doc_id", license_scan.scan(F.col("text"), notices, LICENSE_PHRASES).alias("s")).select("doc_id", "s.*")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base, places = F.col("places.label"), F.col("places.word")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("notices.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices.containment")), F.lit(0.0))).alias("score"))


def encoded_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document and whether they decode to its text: doc_id, n_tokens, exact, ids.

    ``model_file`` defaults to a model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = table(spark, folder, "documents").select("doc_id", piece_transducer.encode_and_check(F.col("text"), model_file).alias("found"))
    return encoded.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.exact", "found.ids")


def quality_verdicts(spark: SparkSession, folder: str, labelled_rows: int = 4000) -> DataFrame:
    """Counts of every document and whether it is kept: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, rule.

    The rules are learned from about ``labelled_rows`` of the labelled documents, chosen by a hash of their id.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    share = min(1.0, labelled_rows / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def statistics(frame: DataFrame) -> DataFrame:
        counted = quality_rules.with_statistics(frame, "text")
        words = F.greatest("n_words", F.lit(1))
        return counted.withColumns({"mean_word": F.col("word_chars") / words, "symbol_share": F.col("n_symbols") / words,
                                    "dup_line_share": F.col("n_dup_lines") / words, "repeat_share": F.col("n_repeat_words") / words})

    rows = statistics(docs.join(F.broadcast(sample), "doc_id")).select("doc_id", "bad", *STATISTICS).collect()
    examples = [(row.asDict(), row.bad) for row in sorted(rows, key=lambda row: row.doc_id)]
    rules = quality_rules.learn(examples, STATISTICS)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = statistics(docs).withColumns({"base_failed": failed, "rule": quality_rules.verdict(rules)})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def whitened_vectors(spark: SparkSession, folder: str, components: int = 8) -> DataFrame:
    """The whitened components of every vector, as fixed-point numbers of 1/1024: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``deviation`` is the exact squared distance from the mean times n squared; null where it exceeds 64 bits.
    """
    usable = whitening.usable_vectors(table(spark, folder, "embeddings"), "embedding")
    vectors = cut_lineage(usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000).alias("x")))
    fitted = whitening.fit(vectors, "x", components)
    sums = F.array(*[F.lit(int(total)) for total in fitted.sums]).cast("array<long>")

    def squared(x: Column, total: Column) -> Column:
        return F.try_multiply(x * fitted.n - total, x * fitted.n - total)

    deviation = F.aggregate(F.zip_with("x", sums, squared), F.lit(0).cast("long"), F.try_add)
    rows = cut_lineage(vectors.select("vec_id", deviation.alias("deviation"), whitening.transform(F.col("x"), fitted).alias("whitened")))
    shares = F.array(*[F.lit(float(x / fitted.total_variance)) for x in fitted.variances]).cast("array<double>")
    error = whitening.identity_error(rows, "whitened")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults and the cheapest repair of each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    ``turns`` has conv_id, turn, role and text. ``conversations`` lists the conv_id to report; those without turns have no faults.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles may not follow each other.
    """
    marked = cut_lineage(conversation_repair.mark_turns(turns, "conv_id", "turn", "role", "text"))
    solved, repaired = conversation_repair.repair(marked)
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conversation").orderBy("place"))
    pairs = marked.withColumn("pair", F.concat(before, initial))
    faults = pairs.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))
    hashes = conversation_repair.text_hashes(repaired)
    report = conversations.select("conv_id").distinct()
    for part in (faults, solved, hashes):
        report = report.join(part, F.col("conv_id").eqNullSafe(part["conversation"]), "left").drop("conversation")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """How many tokens every document has: doc_id, n_bytes, n_tokens, over_limit.

    ``model_file`` defaults to a model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    counted = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count.count_tokens(F.col("text"), model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
