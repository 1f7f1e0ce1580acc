"""Source interleaving by proportionate-fair (Pfair) scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks, and each slot of the mixture holds one block. Block j
of a source with share w is released at slot floor(j / w) and is due before ceil((j + 1) / w).
Assigning each slot to the released block with the earliest deadline meets all deadlines, so after
any t slots a source is less than one block away from w * t (Baruah, Cohen, Plaxton and Varvel,
"Proportionate progress", 1996).

With integer weights the schedule repeats with a period equal to their sum. One period is computed
in independent segments, and each block's slot is derived from it arithmetically. Sources of equal
weight share the slots of their combined weight round-robin, which keeps each block between its own
release and deadline.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingmill.llm.documents import document_key, temp_column_name, with_struct_fields
from postingmill.scratch import materialize
from postingmill.session import repartition_by_key_hash, get_task_count

_SLOTS_PER_SEGMENT = 256

Weights = Mapping[str | None, float] | DataFrame


def smoothed_source_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute weights that downsample dominant sources without oversampling any source.

    Returns one row per ``source``, however small, including the null source. Its ``weight`` is its
    share of the total document count, in proportion to size ** exponent and capped at its size.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.count("*").alias("size")), "source-sizes"
    )
    # Safe to collect: n documents have fewer than sqrt(2 n) distinct source sizes.
    size_histogram = sizes.groupBy("size").count().collect()
    total_docs = sum(size * num_sources for size, num_sources in size_histogram)
    normalizer = math.fsum(
        size**exponent * num_sources for size, num_sources in size_histogram
    )
    share = F.bround(F.lit(total_docs) * F.col("size") ** exponent / normalizer).cast(
        "bigint"
    )
    return sizes.select(
        "source", F.least("size", F.greatest(share, F.lit(1))).alias("weight")
    )


def whole_parts(weights: list[float], resolution: int | None = None) -> list[int]:
    """Scale positive weights to integers, rounding only if the sum would exceed ``resolution``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = min(
        math.lcm(*(share.denominator for share in shares)), resolution or math.inf
    )
    return [max(round(share * period), 1) for share in shares]


def _smallest_integer_type(max_value: int) -> str:
    """Return ``bigint`` if it can hold ``max_value``, otherwise the costlier ``decimal(38,0)``."""
    if max_value >= 10**38:
        raise ValueError(
            "the weights need more than 38 digits; round them with whole_parts"
        )
    return "bigint" if max_value < 2**63 else "decimal(38,0)"


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _release_slot(block: Column, weight: Column, period: Column) -> Column:
    return _int_div(block * period, weight)


def _deadline_slot(block: Column, weight: Column, period: Column) -> Column:
    return _int_div((block + 1) * period + weight - 1, weight)


def _count_released_before(slot: Column, weight: Column, period: Column) -> Column:
    return _int_div(slot * weight + period - 1, period)


def _pending_streams(
    starts: DataFrame, stride: int, weights: Column, period: Column
) -> DataFrame:
    """For each segment ``start``, list the streams ``waiting`` with a previously released block.

    The backlog at a slot is the number of blocks released before it minus the number of elapsed
    slots, regardless of scheduling order. Under earliest deadline first, the pending blocks are
    those with the latest deadlines that have fit in the backlog ever since their release, so they
    can be found without scheduling the earlier slots.
    """
    start = F.col("start")
    block = F.col("block")
    weight = F.col("parts")

    def count_backlog(slot: Column) -> Column:
        return F.aggregate(
            weights, -slot, lambda acc, w: acc + _count_released_before(slot, w, period)
        )

    def admit_candidate(state: Column, candidate: Column) -> Column:
        def reserve_position(position: Column) -> Column:
            free = F.array_remove(state["free"], position).alias("free")
            waiting = F.array_append(state["waiting"], candidate["stream"]).alias(
                "waiting"
            )
            return F.when(position.isNull(), state).otherwise(F.struct(free, waiting))

        highest_free = F.array_max(
            F.filter(state["free"], lambda pos: pos <= candidate["room"])
        )
        return F.transform(F.array(highest_free), reserve_position)[0]

    lookback = F.least(
        start - _release_slot(block, weight, period), F.lit(stride)
    ).cast("int")
    block_window = Window.partitionBy("stream", "block").orderBy("start")
    candidates = F.sort_array(
        F.collect_list(F.struct("deadline", "stream", "room")), asc=False
    )
    initial_state = F.struct(
        F.sequence(F.lit(1), F.size(weights)).alias("free"),
        _typed_literal([], "array<int>").alias("waiting"),
    )
    return (
        starts.withColumn(
            "backlogs",
            F.transform(F.sequence(start, start - stride + 1), count_backlog),
        )
        .select("*", F.posexplode(weights).alias("stream", "parts"))
        .filter(start * weight % period > 0)
        .withColumn("block", _int_div(start * weight, period))
        .withColumn("deadline", _deadline_slot(block, weight, period))
        .withColumn("room", F.array_min(F.slice("backlogs", 1, lookback)))
        .withColumn("room", F.min("room").over(block_window))
        .repartition(get_task_count(starts.sparkSession), "start")
        .groupBy("start")
        .agg(
            F.aggregate(candidates, initial_state, admit_candidate)["waiting"].alias(
                "waiting"
            )
        )
    )


def schedule_period(
    spark: SparkSession, int_weights: list[int], max_slots: int | None = None
) -> DataFrame:
    """Schedule one period by earliest deadline first, returning (stream, parts, turn, first_slot).

    Streams are numbered by their index in ``int_weights``, and ties go to the lower index. If
    ``max_slots`` is less than the period, only the first ``max_slots`` slots are returned.
    """
    num_slots = (
        sum(int_weights) if max_slots is None else min(sum(int_weights), max_slots)
    )
    int_type = _smallest_integer_type(sum(int_weights) * (num_slots + 2))
    weights = _typed_literal(int_weights, f"array<{int_type}>")
    period = F.lit(str(sum(int_weights))).cast(int_type)
    start = F.col("start")
    stride = max(_SLOTS_PER_SEGMENT, len(int_weights))

    def count_scheduled_blocks(weight: Column, stream: Column) -> Column:
        is_pending = F.coalesce(F.array_contains("waiting", stream), F.lit(False))
        return _count_released_before(start, weight, period) - is_pending.cast("int")

    def schedule_slot(state: Column, slot: Column) -> Column:
        def get_deadline_if_released(block: Column, weight: Column) -> Column:
            is_released = (weight > 0) & (block * period < (slot + 1) * weight)
            return F.when(is_released, _deadline_slot(block, weight, period))

        def assign_to_stream(stream: Column) -> Column:
            block_counts = F.transform(
                state["done"], lambda n, i: n + (i == stream).cast("int")
            )
            assignment = F.struct(
                stream.alias("stream"), F.get(state["done"], stream).alias("turn")
            )
            assignments = F.array_append(state["order"], assignment)
            return F.struct(block_counts.alias("done"), assignments.alias("order"))

        deadlines = F.zip_with(state["done"], weights, get_deadline_if_released)
        next_stream = (
            F.array_position(deadlines, F.array_min(deadlines)).cast("int") - 1
        )
        return F.transform(F.array(next_stream), assign_to_stream)[0]

    initial_state = F.struct(
        F.transform(weights, count_scheduled_blocks).alias("done"),
        _typed_literal([], "array<struct<stream: int, turn: bigint>>").alias("order"),
    )
    segment_slots = F.sequence(start, F.least(start + stride, F.lit(num_slots)) - 1)
    starts = spark.range(0, num_slots, stride).toDF("start")
    segments = starts.join(
        _pending_streams(starts, stride, weights, period), "start", "left"
    )
    return (
        repartition_by_key_hash(segments, "start")
        .select(
            start,
            F.posexplode(
                F.aggregate(segment_slots, initial_state, schedule_slot)["order"]
            ),
        )
        .select("col.*", (start + F.col("pos")).alias("first_slot"))
        .select("stream", weights[F.col("stream")].alias("parts"), "turn", "first_slot")
    )


def _weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return one row per ``source`` with an integer ``weight``."""
    if isinstance(weights, DataFrame):
        raw_weight = F.col("weight")
        is_valid = F.coalesce((raw_weight >= 0) & (raw_weight % 1 == 0), F.lit(False))
        checks = weights.groupBy("source").agg(
            (F.every(is_valid) & (F.count("*") == 1)).alias("ok")
        )
        if not checks.filter(~F.col("ok")).isEmpty():
            raise ValueError("each source needs one weight, whole and not negative")
        return weights.select("source", raw_weight.cast("bigint"))
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    positive_weights = {source: weight for source, weight in weights.items() if weight}
    int_weights = dict(
        zip(positive_weights, whole_parts(list(positive_weights.values())), strict=True)
    )
    rows = [
        {"source": source, "weight": int_weights.get(source, 0)} for source in weights
    ]
    row_type = f"struct<source: string, weight: {_smallest_integer_type(sum(int_weights.values()))}>"
    return spark.range(1, numPartitions=1).select(
        F.inline(_typed_literal(rows, f"array<{row_type}>"))
    )


def _random_bucket(spark: SparkSession, hash_value: Column) -> Column:
    return F.shiftright(hash_value, 64 - (4 * get_task_count(spark)).bit_length())


def _assign_streams(docs: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Pack each row with its ``stream``, ``weight``, seeded hash (``draw``) and bucket (``lot``).

    The stream "" holds all sources not listed in ``weights``. The hash includes the text, if there
    is one, so that documents with a duplicate or null id neither skew one bucket nor change order
    on a retry.
    """
    default_row = weights.filter(F.col("source").isNull()).first()
    default_weight = F.lit(default_row["weight"] if default_row else 0)
    stream_weights = weights.select(
        "source", "weight", F.concat(F.lit("="), "source").alias("stream")
    )
    row_hash = F.xxhash64(
        document_key() if "text" in docs.columns else "doc_id", F.lit(seed)
    )
    return (
        docs.select(
            F.struct("*").alias("row"), "doc_id", "source", row_hash.alias("draw")
        )
        .join(stream_weights, "source", "left")
        .withColumn("stream", F.coalesce("stream", F.lit("")))
        .withColumn("weight", F.coalesce("weight", default_weight))
        .withColumn("lot", _random_bucket(docs.sparkSession, F.col("draw")))
        .drop("source")
    )


def _unpack_rows(packed: DataFrame, extra_fields: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add the fields of the ``extra_fields`` struct."""
    temp_col = temp_column_name()
    return with_struct_fields(
        packed.select("row.*", extra_fields.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def _with_offsets(counts: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
    """Add ``offset``, the cumulative ``count`` of the preceding rows with the same key."""
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy(*order_by))
    return counts.withColumn("offset", running_total - F.col("count"))


def _rank_streams(streams: DataFrame) -> DataFrame:
    """Add ``seat``, a zero-based rank by descending size among streams of equal weight."""
    keys = ["weight", "size", "lot"]
    bucketed = streams.withColumn(
        "lot", _random_bucket(streams.sparkSession, F.xxhash64("stream"))
    )
    offsets = _with_offsets(
        bucketed.groupBy(*keys).count(), "weight", F.desc("size"), "lot"
    )
    rank = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy(*keys).orderBy("stream"))
        - 1
    )
    return bucketed.join(offsets, keys).select(*streams.columns, rank.alias("seat"))


def _assign_slots(blocks: DataFrame, slots: DataFrame, period: Column) -> DataFrame:
    """Add each block's ``slot``, given the per-period ``slots`` of its weight group (``team``)."""
    index_in_group = F.col("block") * F.col("members") + F.col("seat")
    group_weight = F.col("parts") * F.col("members")
    slot = _int_div(index_in_group, group_weight) * period + F.col("first_slot")
    return (
        blocks.withColumn("turn", (index_in_group % group_weight).cast("bigint"))
        .join(
            slots.select(F.col("stream").alias("team"), "turn", "first_slot"),
            ["team", "turn"],
        )
        .withColumn("slot", slot.cast("bigint"))
    )


def _build_bucket_schedule(
    buckets: DataFrame, block_size: int, surplus: bool
) -> tuple[DataFrame, Column, int]:
    """Return each bucket's ``parts`` and block ``slots``, the period, and the mixture's end slot.

    Streams of equal weight form a group (``team``). Only one row per group is collected to the
    driver, and integer weights that sum to n have fewer than sqrt(2 n) distinct values. Unless
    ``surplus`` is true, slots after the end of the mixture may be omitted.
    """
    spark, size = buckets.sparkSession, F.col("size")
    active_buckets = buckets.filter(F.col("weight") > 0)
    streams = active_buckets.groupBy("stream", "weight").agg(
        F.sum("count").alias("size")
    )
    size_limit_expr = F.max(size) if surplus else F.min(size)
    group_stats = sorted(
        streams.groupBy("weight")
        .agg(F.count("*"), size_limit_expr, F.max(size))
        .collect()
    )
    weight_gcd = math.gcd(*(int(weight) for weight, *_ in group_stats))
    total_weight = sum(
        int(weight) // weight_gcd * num_streams
        for weight, num_streams, *_ in group_stats
    )
    groups = []
    exhaustion_bounds = []
    max_value = total_weight * weight_gcd
    for group_id, (weight, num_streams, size_limit, max_size) in enumerate(group_stats):
        reduced_weight = int(weight) // weight_gcd
        groups.append(
            {
                "weight": int(weight),
                "team": group_id,
                "members": num_streams,
                "parts": reduced_weight,
            }
        )
        exhaustion_bounds.append(
            (size_limit // block_size + 1) * total_weight // reduced_weight + 1
        )
        max_value = max(max_value, (max_size + 2) * total_weight)
    max_slots = (max if surplus else min)(exhaustion_bounds, default=0)
    int_type = _smallest_integer_type(max_value)
    period = F.lit(str(total_weight)).cast(int_type)

    group_type = (
        f"struct<weight: {int_type}, team: int, members: bigint, parts: {int_type}>"
    )
    group_lookup = spark.range(1).select(
        F.inline(_typed_literal(groups, f"array<{group_type}>"))
    )
    ranked_streams = materialize(
        _rank_streams(streams).join(F.broadcast(group_lookup), "weight"), "seats"
    )
    group_weights = [group["parts"] * group["members"] for group in groups]
    slots = materialize(schedule_period(spark, group_weights, max_slots), "period")

    first_incomplete_blocks = ranked_streams.withColumn(
        "block", _int_div(size, block_size)
    )
    end_slot = (
        _assign_slots(first_incomplete_blocks, slots, period)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    first_row = F.col("offset")
    last_row = F.col("offset") + F.col("count") - 1
    block_range = F.sequence(
        _int_div(first_row, block_size), _int_div(last_row, block_size)
    )
    blocks = (
        active_buckets.join(ranked_streams, ["stream", "weight"])
        .repartition(get_task_count(spark), "stream", "lot")
        .withColumn("block", F.explode(block_range))
    )
    slots_by_bucket = (
        _assign_slots(blocks, slots, period)
        .groupBy("stream", "lot", "parts")
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    bucket_schedule = buckets.select("stream", "lot", "offset").join(
        slots_by_bucket, ["stream", "lot"], "left"
    )
    return materialize(bucket_schedule, "timetable"), period, end_slot


def _schedule_rows(
    docs: DataFrame, weights: Weights, block_size: int, seed: int, surplus: bool
) -> DataFrame:
    """Return each input ``row`` with its ``schedule`` struct.

    Each bucket is sorted and joined to its slots in one task, which avoids shuffling rows twice.
    """
    rows = _assign_streams(docs, _weight_table(docs.sparkSession, weights), seed)
    bucket_sizes = rows.groupBy("stream", "weight", "lot").count()
    buckets = materialize(_with_offsets(bucket_sizes, "stream", "lot"), "lots")
    bucket_schedule, period, end_slot = _build_bucket_schedule(
        buckets, block_size, surplus
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("stream", "lot").orderBy("draw", "doc_id")
    )
    rank = F.col("offset") + F.col("within") - 1
    weight = F.col("parts")
    block = _int_div(rank, block_size)
    slot = F.get("slots", (block - _int_div(F.col("offset"), block_size)).cast("int"))
    schedule = F.struct(
        F.try_divide(weight.cast("double"), period.cast("double")).alias("share"),
        block.alias("block"),
        _release_slot(block, weight, period).alias("release"),
        _deadline_slot(block, weight, period).alias("deadline"),
        slot.alias("slot"),
        F.when(slot < end_slot, slot * block_size + rank % block_size).alias(
            "position"
        ),
    )
    ranked = rows.withColumn("within", rank_in_bucket).join(
        bucket_schedule, ["stream", "lot"], "left"
    )
    return ranked.select("row", schedule.alias("schedule"))


def schedule_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Add the columns ``share``, ``block``, ``release``, ``deadline``, ``slot`` and ``position``.

    ``weights`` maps sources to relative document counts; the key ``None`` covers all other sources
    combined, including the null source. Weights are not rounded, and ``share`` is the fraction of
    all slots allocated to the row's source. The mixture ends at the first slot whose source has no
    full block left. ``position`` is the zero-based row index in the mixture and is null for surplus
    rows. Sources without a weight get no slots, and weights of absent sources are ignored. Each row
    is scheduled individually regardless of its length, including duplicates and rows with a null id
    or text. The result does not depend on how the input is partitioned.

    To scale to any number of sources, ``weights`` can be a DataFrame of ``source`` and integer
    ``weight``, as returned by ``smoothed_source_weights``. Its null source acts as the key ``None``.

    Slots are computed for one period or up to the last surplus block, whichever comes first. A very
    small share makes both limits large; ``mix_sources`` stops at the end of the mixture instead.
    """
    return _unpack_rows(
        _schedule_rows(docs, weights, block_size, seed, surplus=True), F.col("schedule")
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 1, seed: int = 0
) -> DataFrame:
    """Return the rows that ``schedule_sources`` gives a ``position``, unchanged and in order."""
    position = F.col("schedule.position")
    scheduled = _schedule_rows(docs, weights, block_size, seed, surplus=False)
    return scheduled.filter(position.isNotNull()).orderBy(position).select("row.*")


def with_stored_position(mixture: DataFrame) -> DataFrame:
    """Add ``position`` to a Parquet table that was written in order, such as a mixture.

    Rows are numbered from 0 across files in file name order. Rows that were not read from Parquet
    files have no stored order and get null.
    """
    try:
        metadata = mixture.metadataColumn("_metadata")
        file_path = metadata["file_path"]
        row_index = metadata["row_index"]
        packed = mixture.select(
            F.struct("*").alias("row"),
            file_path.alias("file"),
            row_index.alias("index"),
        )
    except AnalysisException:
        return mixture.withColumn("position", F.lit(None).cast("bigint"))
    row_counts = packed.groupBy("file").agg((F.max("index") + 1).alias("size"))
    file_offset = F.sum("size").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "size"
    )
    offsets = materialize(
        row_counts.select("file", file_offset.alias("offset")), "file-offsets"
    )
    position = F.struct((F.col("offset") + F.col("index")).alias("position"))
    return _unpack_rows(packed.join(offsets, "file"), position)
