"""Group WARC records into captures, regardless of their position or which archive file contains them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.operators.joins import prepare_lookup
from tillbook.workspace import materialize

# Response types contain or reference the fetched content; companion types describe the same fetch.
RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def assemble_captures(records: DataFrame, row_records: int = 1000) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, and ``requests`` and ``metadata`` arrays.

    Each record is nested as a struct of all its columns, which must include ``record_id``, ``record_type`` and
    ``concurrent_to``. Drop ``payload`` beforehand if it is not needed; otherwise it is shuffled once.

    Crawlers differ in which record carries ``WARC-Concurrent-To``, so links are undirected and may pass through
    one intermediate request or metadata record. If several responses match, the one with the smallest id is used.
    A record whose response is missing still gets a capture, with a null ``response``. A capture with more than
    ``row_records`` request and metadata records is split across rows, with the response in ``part`` 0.

    Records are deduplicated. Rows with a null id and records of other types are dropped.
    Empty input returns an empty DataFrame.
    """
    valid = records.filter(
        col("record_id").isNotNull()
        & col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
    )
    nested = materialize(valid.select(struct("*").alias("record"))).withColumn(
        "record_id", col("record.record_id")
    )
    is_response = col("record.record_type").isin(*RESPONSE_TYPES)
    responses = nested.filter(is_response)
    companions = nested.filter(~is_response)

    assigned = _with_capture_id(
        companions, responses.select("record_id"), _build_record_links(nested)
    )
    part_counts = assigned.groupBy("capture_id").agg(
        ceil(count("*") / row_records).alias("parts")
    )
    part = zeroifnull(pmod(xxhash64("record_id"), "parts"))
    record_arrays = [
        sort_array(
            collect_set(when(col("record.record_type") == record_type, col("record")))
        ).alias(name)
        for record_type, name in zip(COMPANION_TYPES, ("requests", "metadata"))
    ]
    with_part_counts = assigned.join(
        prepare_lookup(part_counts.filter("parts > 1")), "capture_id", "left"
    )
    grouped_companions = with_part_counts.groupBy(
        struct("capture_id", part.alias("part")).alias("key")
    ).agg(*record_arrays)

    join_key = struct(
        col("record_id").alias("capture_id"), lit(0).cast("long").alias("part")
    )
    keyed_responses = responses.select(
        join_key.alias("key"), col("record").alias("response")
    ).dropDuplicates(["key"])
    return keyed_responses.join(grouped_companions, "key", "full").select(
        "key.*",
        "response",
        *[coalesce(name, array()).alias(name) for name in ("requests", "metadata")]
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the ``response`` and ``metadata`` of the capture each revisit refers to.

    The column is null for non-revisit captures and when the original is missing from the input.
    """
    materialized = materialize(captures)
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    non_revisits = materialized.filter(~is_revisit)
    originals = non_revisits.filter("response IS NOT NULL").select(
        col("capture_id").alias("original_id"),
        struct("response", "metadata").alias("original"),
    )
    revisits = materialized.filter(is_revisit).withColumn(
        "original_id", col("response.refers_to")
    )
    resolved = revisits.join(originals, "original_id", "left").drop("original_id")
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def _build_record_links(records: DataFrame) -> DataFrame:
    directed_links = records.select(
        "record_id", explode("record.concurrent_to").alias("other")
    )
    return directed_links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )


def _with_capture_id(
    companions: DataFrame, response_ids: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``capture_id`` from a directly linked response, or else from a response two hops away.

    Fall back to the record's smallest ``concurrent_to`` id, then to its own id.
    """
    response_links = links.join(
        response_ids.withColumnRenamed("record_id", "other"), "other", "left_semi"
    )
    direct_matches = response_links.groupBy("record_id").agg(
        F.min("other").alias("capture_id")
    )
    joined = materialize(companions.join(direct_matches, "record_id", "left"))
    matched = joined.filter("capture_id IS NOT NULL")
    unmatched = joined.filter("capture_id IS NULL").drop("capture_id")
    if unmatched.isEmpty():
        return matched

    neighbours = matched.select(
        col("record_id").alias("other"), "capture_id"
    ).distinct()
    indirect_links = links.join(unmatched, "record_id", "left_semi").join(
        materialize(neighbours), "other"
    )
    indirect_matches = indirect_links.groupBy("record_id").agg(
        F.min("capture_id").alias("capture_id")
    )
    capture_id = coalesce("capture_id", array_min("record.concurrent_to"), "record_id")
    remaining = unmatched.join(indirect_matches, "record_id", "left").withColumn(
        "capture_id", capture_id
    )
    return matched.unionByName(materialize(remaining))
