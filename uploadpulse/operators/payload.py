"""The JSON payload of upload events and the URL counts derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uploadpulse.sources.messages import json_object, once, variant_type


def _field(obj: Column, name: str) -> Column:
    return obj.getItem(name)


def unpack_payload(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpack ``data`` into ``info``, ``payload_company_id``, ``production_country`` and ``media_files``.

    ``payload_ok`` tells whether ``data`` is exactly one JSON object. A field
    that is missing, null or of another type gives NULL. Text is kept as
    written, with JSON escapes decoded. ``keep`` names extra columns to carry.
    """
    staged = once(events.select("item_id", "ts_ns", *dict.fromkeys((*keep, "data"))), json_object(F.col("data")).alias("_o"))

    def typed(name: str, type_name: str, sql_type: str) -> Column:
        v = _field(F.col("_o"), name)
        return F.when(variant_type(v) == F.lit(type_name), F.try_variant_get(v, "$", sql_type))

    info = typed("info", "STRING", "string")
    cid = _field(F.col("_o"), "company_id")
    company = F.when(variant_type(cid).isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
                     F.try_variant_get(cid, "$", "bigint"))
    country = typed("production_country", "STRING", "string")
    files = _field(F.col("_o"), "media_files")
    files_ok = variant_type(files).isin("ARRAY<STRING>", "ARRAY<VOID>")
    names = F.try_variant_get(files, "$", "array<string>")
    media_files = F.when(files_ok & F.forall(names, lambda name: name.isNotNull()), names)
    return staged.select("item_id", "ts_ns", *keep, F.col("_o").isNotNull().alias("payload_ok"),
                         info.alias("info"), company.alias("payload_company_id"),
                         country.alias("production_country"), media_files.alias("media_files"))


def url_key(url: Column) -> Column:
    """``<text after the last dot>:<url>``, the whole url standing in when it has no dot."""
    return F.concat(F.substring_index(url, ".", -1), F.lit(":"), url)


def url_of_key(key: Column) -> Column:
    """The URL that :func:`url_key` makes a key of; NULL for a text that no URL gives."""
    dotted = F.substring(key, F.length(F.substring_index(key, ".", -1)) + 2, F.length(key))
    undotted = F.substring(key, F.call_function("div", F.length(key), F.lit(2)).cast("int") + 2, F.length(key))
    url = F.when(F.contains(key, F.lit(".")), dotted).otherwise(undotted)
    return F.when(url_key(url) == key, url)


def url_counts(urls: Column) -> Column:
    """A map from each URL's key to the number of times the URL occurs in the list."""
    keys = F.transform(F.filter(F.coalesce(urls, F.array().cast("array<string>")), lambda u: u.isNotNull()),
                       url_key)

    def counted(ordered: Column) -> Column:
        """Equal keys stand together, so each count is the distance between two starts."""
        starts = F.filter(F.transform(ordered, lambda k, i: F.when((i == 0) | (k != F.get(ordered, i - 1)), i)), lambda i: i.isNotNull())
        return F.get(F.transform(F.array(starts), lambda at: F.map_from_arrays(
            F.transform(at, lambda i: F.get(ordered, i)),
            F.transform(at, lambda i, n: (F.coalesce(F.get(at, n + 1), F.size(ordered)) - i).cast("long")))), F.lit(0))

    # Inside the one-element list, the sorted keys are computed once.
    return F.get(F.transform(F.array(F.array_sort(keys)), counted), F.lit(0))


def url_counts_from_payload(events: DataFrame) -> DataFrame:
    """URL counts rebuilt from each event's payload file list, checked against its stored map."""
    from uploadpulse.functions import map_equals

    unpacked = unpack_payload(events, keep=("url_by_media",))
    rebuilt = unpacked.select("item_id", "ts_ns", "url_by_media",
                              url_counts(F.col("media_files")).alias("url_counts"))
    return rebuilt.select(
        "item_id", "ts_ns", "url_counts",
        F.coalesce(map_equals(F.col("url_counts"), F.col("url_by_media")), F.lit(False)).alias("matches"))


def event_payload(info: Column, company_id: Column, country: Column, urls: Column) -> Column:
    """Pack note, seller, country and URL list into the JSON payload text."""
    return F.to_json(F.struct(info.alias("info"), company_id.alias("company_id"),
                              country.alias("production_country"), urls.alias("media_files")),
                     {"ignoreNullFields": "false"})


PAYLOAD_FIELDS = ["company_id", "info", "media_files", "production_country"]


def repair_payloads(events: DataFrame) -> DataFrame:
    """Every event's payload packed again: item_id, ts_ns, info, media_files, data, repaired.

    A missing note becomes empty text. A missing file list is rebuilt from the stored URL counts, in
    binary order. Seller and country are those of the event. ``repaired`` is false where the stored payload
    already is an object of exactly these four fields with equal values.
    """
    unpacked = unpack_payload(events, keep=("company_id", "country", "url_by_media", "data"))
    counted = F.transform(F.map_entries("url_by_media"), lambda e: F.array_repeat(url_of_key(e["key"]), F.greatest(e["value"], F.lit(0)).cast("int")))
    rebuilt = F.array_sort(F.filter(F.flatten(counted), lambda url: url.isNotNull()))
    files = F.coalesce("media_files", rebuilt, F.array().cast("array<string>"))
    packed = once(unpacked, F.coalesce("info", F.lit("")).alias("_info"), files.alias("_files"))
    no_country = F.get_json_object("data", "$.production_country").isNull() & F.col("production_country").isNull()
    same = (F.col("payload_ok") & (F.array_sort(F.json_object_keys("data")) == F.array(*map(F.lit, PAYLOAD_FIELDS)))
            & F.col("info").isNotNull() & F.col("media_files").isNotNull() & F.col("payload_company_id").eqNullSafe(F.col("company_id"))
            & F.when(F.col("country").isNull(), no_country).otherwise(F.col("production_country").eqNullSafe(F.col("country"))))
    data = event_payload(F.col("_info"), F.col("company_id"), F.col("country"), F.col("_files"))
    return packed.select("item_id", "ts_ns", F.col("_info").alias("info"), F.col("_files").alias("media_files"), data.alias("data"),
                         (~F.coalesce(same, F.lit(False))).alias("repaired"))


def media_hosts(events: DataFrame) -> DataFrame:
    """Per media host, its linked files and the outcomes of the events that link them.

    The host is the text after the first ``://`` up to the next ``/``, ``?`` or ``#``, A to Z in lower case; NULL without one.
    """
    files = unpack_payload(events, keep=("is_created",)).select("item_id", "ts_ns", "is_created", F.explode("media_files").alias("url"))
    found = F.translate(F.regexp_extract("url", r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    per_event = (files.withColumn("host", F.when(found != "", found)).groupBy("host", "item_id", "ts_ns")
                 .agg(F.count("*").alias("files"), F.bool_or("is_created").alias("created")))
    per_item = per_event.groupBy("host", "item_id").agg(F.sum("files").alias("files"), F.count("*").alias("events"), F.count_if("created").alias("created"))
    return per_item.groupBy("host").agg(F.sum("files").alias("files"), F.sum("events").alias("events"), F.count("*").alias("items"),
                                        F.sum("created").alias("created_events")).withColumn("created_share", F.col("created_events") / F.col("events"))
