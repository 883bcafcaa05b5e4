"""Fuzzy line deduplication using native Spark expressions.

Lines are normalized to lowercase words and linked if their word-level edit similarity meets a threshold. Only the
first occurrence in each connected component is kept.

Candidate generation has no false negatives. Each line is split into segments, and an edit changes at most one of them.
All but k segments therefore appear unchanged, near their original position, in every line within k edits. Based on
Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).

Segments from boilerplate and frequently quoted passages form hot buckets, which would pair every line containing them.
Those lines use prefix filtering instead: two matching lines share one of the k + 1 rarest words of each. Based on
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).

There is an n-gram for every word in the corpus, and most collide with no other. N-grams are therefore packed into one
integer each, shuffled in arrays, and matched by sorting those arrays.

Candidate generation and verification shuffle several times the input size. Both run in multiple passes, each of which
frees its disk space before the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    array_size,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.names import quoted
from tallyhouse.llm.corpus import (
    join_document_results,
    select_keyed_texts,
    bind_once,
    checkpoint_to_storage,
    checkpoint_with_cleanup,
)
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import join_by_id, join_lookup
from tallyhouse.operators.tuning import with_columns_evaluated_once
from tallyhouse.session import session_settings

# A regex matches explicitly listed Latin-1 characters several times faster than ranges or Unicode categories.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_PROSE = rf"\A[{_LATIN_LETTERS} ,.]*\z"
_NUMBER = "[0123456789]+"
_NO_NUMBER = r"\A[^0123456789]*\z"

# Matches any character that is neither a space nor part of a word.
_SYMBOL_PATTERN = rf"[[^{_LATIN_LETTERS} ]&&[^\p{{L}}\p{{M}}\p{{N}}]]"

# Maximum segment width in words, long enough that chance matches are rare. Affects performance only.
_SEGMENT_WORDS = 4

# Words are hashed into this many codes, so that each fits in a single character for ``levenshtein``.
_NUM_WORD_CODES = 2**20

# A line's word codes are stored as UTF-32, which is much faster to read than an array.
_CODE_BYTES = 4

# Buckets above this size may be treated as hot and skip all-pairs comparison. Affects performance only.
_CROWD = 32

# Skewed buckets (too large for a bin) are broadcast up to this count. Above it, a shuffle join is used.
_MOST_BROADCAST_BUCKETS = 2**17

# Disk budget per pass, in word codes. Raised to the total word count of the distinct lines if that is larger.
_WORDS_PER_PASS = 2**26

# Approximate shuffle volume per word for the segment and rare-word searches, in multiples of the code size.
_SEGMENT_BULK, _RARE_WORD_BULK = 2, 4

# Approximate maximum number of n-grams per bin, held in a single array. Affects performance only.
_BIN_RUNS = 2**16

# Lines shorter than this have their size packed into each n-gram entry. Other sizes are looked up afterwards.
_LONG_LINE_WORDS = 256

# ``monotonically_increasing_id`` equals the partition index times this value, plus the row offset in the partition.
_IDS_PER_TASK = 2**33

# A 256-bit sketch in which each word of a line sets one bit.
_SKETCH_COLUMNS = [f"bits_{part}" for part in range(4)]

_SEARCH_SPARK_CONF = {
    # Hashes rarely repeat and there are many lists, so Spark would build dictionaries and hash tables, then drop them.
    "parquet.enable.dictionary": "false",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Pin the default: without whole-stage codegen, Spark would copy a bin's array for each of its n-grams.
    "spark.sql.codegen.wholeStage": "true",
}


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold for treating two lines as near duplicates.

    Two lines match if one minus their word-level edit distance, normalized by the longer line's length, is at least
    ``min_similarity``. At 0.75 and below, segments get shorter and far more candidate pairs must be compared.
    """

    min_similarity: float = 0.8

    def __post_init__(self):
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must lie above 0 and be at most 1")

    def allowed_edits(self, words: Column) -> Column:
        """Return the maximum edit distance for a match, given the word count of the longer line."""
        return floor(words * (1 - self.min_similarity) + 1e-9).cast("int")


def dedup_lines(
    documents: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    removed_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence by id and line number.

    All rows and columns are returned; ``removed_column`` adds or overwrites a column with the number of lines removed.
    Text is split on line feeds, and lines with no words are always kept. Null text stays null, and text with all its
    lines removed becomes empty. Null ids sort first. Rows with the same id and text are treated as one document and
    get the same result. Lines are never truncated for comparison, and empty input produces empty output.
    """
    find_removals = partial(
        _find_lines_to_remove,
        select_keyed_texts(documents, id_column, text_column),
        config,
    )
    with session_settings(documents.sparkSession, _SEARCH_SPARK_CONF):
        removals = checkpoint_with_cleanup(
            documents.sparkSession, find_removals, "removals"
        )
    joined = join_document_results(documents, removals, id_column, text_column, "left")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    text = col("row")[text_column]
    deduped_text = when(isnull("removed"), text).otherwise(
        bind_once(split(text, "\n"), join_kept_lines)
    )
    row = col("row").withField(quoted(text_column), deduped_text)
    if removed_column:
        row = row.withField(quoted(removed_column), zeroifnull(array_size("removed")))
    return joined.select(row.alias("row")).select("row.*")


def tokenize_line(line: Column, config: LineMatchConfig) -> Column:
    """Split a line into lowercase words.

    Numbers are normalized to 0 if their count is within the line's allowed edits. Notices that differ only by date
    then match exactly, while the rows of a numeric table stay distinct.
    """
    has_few_numbers = regexp_count(line, lit(_NUMBER)) <= config.allowed_edits(
        F.size(_split_words(line))
    )
    normalized = when(
        ~line.rlike(_NO_NUMBER) & has_few_numbers, regexp_replace(line, _NUMBER, "0")
    ).otherwise(line)
    unpunctuated = replace(replace(lower(line), lit(","), lit(" ")), lit("."), lit(" "))
    return when(line.rlike(_PLAIN_PROSE), _split_on_spaces(unpunctuated)).otherwise(
        _split_words(normalized)
    )


def _split_words(line: Column) -> Column:
    return _split_on_spaces(regexp_replace(lower(line), _SYMBOL_PATTERN, " "))


def _split_on_spaces(line: Column) -> Column:
    """Split on spaces and drop empty tokens. This is much cheaper than a regex match per word."""
    return array_remove(split(line, " "), "")


def _encode_words(words: Column) -> Column:
    """Encode each word as one UTF-32 character. Spark compiles whole-array casts, but interprets casts in a lambda."""
    codes = transform(
        words, lambda word: xxhash64(word).bitwiseAND(_NUM_WORD_CODES - 1) + 2**16
    )
    return concat_ws(
        "", codes.cast("array<int>").cast("array<binary>").cast("array<string>")
    ).cast("binary")


def _get_distinct_lines(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the first occurrence of each normalized line: ``line`` (``doc``, ``number``), ``size`` and ``codes``.

    Lines with no words are all treated as distinct, and one is appended to each text as an end sentinel. Once the rows
    are materialized, ``id`` is a compact surrogate key for the line.
    """
    lines = texts.select(
        "doc", posexplode(array_append(split("text", "\n"), "")).alias("number", "text")
    )
    words = tokenize_line(col("text"), config)
    size = (length("codes") / _CODE_BYTES).cast("int")
    # ANSI mode does not allow casting an integer to binary.
    with session_settings(texts.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        lines = with_columns_evaluated_once(lines, codes=_encode_words(words))
    lines = lines.withColumns({"line": struct("doc", "number"), "size": size})
    # The deduplication key is two 64-bit hashes of the codes. It also covers the exact words if no edits are allowed.
    extra_key = when(size == 0, xxhash64("line")).when(
        config.allowed_edits(size) == 0, xxhash64(words)
    )
    deduped = lines.groupBy(
        xxhash64("size", extra_key, "codes"),
        xxhash64("codes", when(size == 0, col("line"))),
    )
    deduped = deduped.agg(
        F.min("line").alias("line"),
        *(first(name).alias(name) for name in ("size", "codes")),
    )
    widths = _ngram_widths(col("size"), config).alias("widths")
    return deduped.select(
        monotonically_increasing_id().alias("id"), "line", "size", "codes", widths
    )


def _find_lines_to_remove(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the ``removed`` line numbers for each ``doc``: those that are not the first in their cluster."""
    lines = checkpoint_to_storage(_get_distinct_lines(texts, config), "lines")
    near_duplicates = _find_near_duplicate_lines(lines, config).selectExpr(
        "line.doc.*", "line.number AS near"
    )
    line_numbers = lines.select("line.doc.*", "line.number").unionByName(
        near_duplicates, allowMissingColumns=True
    )
    per_doc = line_numbers.groupBy("digest", "id").agg(
        *(collect_list(name).alias(name) for name in ("number", "near"))
    )
    exact_duplicates = array_except(sequence(lit(0), array_max("number")), "number")
    removals = with_columns_evaluated_once(
        per_doc, removed=concat(exact_duplicates, "near")
    ).filter(F.size("removed") > 0)
    return removals.select(struct("id", "digest").alias("doc"), "removed")


def _find_near_duplicate_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the lines connected to an earlier line. The result is the same as an all-pairs comparison."""
    total_words = _total_size(lines)
    runner = _MultiPassRunner(lines.sparkSession, max(total_words, _WORDS_PER_PASS))
    search = partial(
        _meetings, lines, _find_skewed_buckets(lines), _EntryCodec.of(lines), config
    )
    collisions = _resolve_long_line_sizes(
        runner.run(search, total_words * _SEGMENT_BULK, "meetings"), lines, config
    )
    pairs, unresolved_ids = _find_candidates(collisions, config)
    candidate_ids = (
        pairs.select(explode(array("id", "other_id")).alias("id"))
        .union(unresolved_ids)
        .distinct()
    )
    candidate_lines = checkpoint_to_storage(
        lines.drop("widths").join(candidate_ids, "id", "left_semi"), "suspects"
    )
    if unresolved_ids.isEmpty():
        return _cluster_matching_lines(pairs, candidate_lines, config, runner).select(
            "line"
        )

    hot_lines = checkpoint_with_cleanup(
        runner.spark,
        partial(_with_rare_words, candidate_lines, unresolved_ids, config),
        "crowded",
    )
    clusters = _cluster_matching_lines(
        pairs.union(_pair_with_bucket_leaders(hot_lines, config)),
        candidate_lines,
        config,
        runner,
    )
    members = checkpoint_to_storage(
        _members(_map_to_roots(hot_lines, clusters, "line")), "members"
    )
    search = partial(
        _find_cross_group_pairs,
        members,
        checkpoint_to_storage(_find_largest_groups(members), "largest"),
        config,
    )
    cross_cluster_pairs = runner.run(
        search, _total_size(hot_lines) * _RARE_WORD_BULK, "crossings"
    )
    return clusters.union(
        _cluster_matching_lines(
            cross_cluster_pairs, candidate_lines, config, runner, clusters
        )
    ).select("line")


@dataclass(frozen=True)
class _MultiPassRunner:
    """Runs a step over one subset of buckets at a time, with a disk budget of ``words`` word codes per pass."""

    spark: SparkSession
    words: int

    def run(
        self, step: Callable[[Column], DataFrame], words: int, label: str
    ) -> DataFrame:
        """Call ``step`` with a ``bucket`` filter per pass and union the results. ``words`` is its total shuffle size."""
        num_passes = max(math.ceil(words / self.words), 1)
        bucket_filters = [
            pmod("bucket", lit(num_passes)) == index for index in range(num_passes)
        ]
        # Spark estimates exploded rows to be as small as their source, and would try to broadcast them.
        with session_settings(
            self.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            return reduce(
                DataFrame.union,
                (
                    checkpoint_with_cleanup(
                        self.spark, partial(step, bucket_filter), label
                    )
                    for bucket_filter in bucket_filters
                ),
            )


def _total_size(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum("size"))).first()[0]


def _segment_width(size: Column, config: LineMatchConfig) -> Column:
    """Return a segment width, in words, that gives a line more segments than allowed edits."""
    return least(
        floor(size / (config.allowed_edits(size) + 1)).cast("int"), lit(_SEGMENT_WORDS)
    )


def _ngram_widths(size: Column, config: LineMatchConfig) -> Column:
    """Return the segment widths of equal-length or longer lines that could match a line of this size."""
    sizes = sequence(size, ceil(size / config.min_similarity).cast("int"))
    sizes = F.filter(
        sizes,
        lambda other_size: config.allowed_edits(other_size)
        >= greatest(other_size - size, lit(1)),
    )
    widths = array_distinct(
        transform(sizes, lambda other_size: _segment_width(other_size, config))
    )
    # Once this holds, it holds for all larger sizes too, so there is no need to enumerate them.
    is_full_width = size > _SEGMENT_WORDS * (size * (1 - config.min_similarity) + 1) + 1
    return when(is_full_width, array(lit(_SEGMENT_WORDS))).otherwise(widths)


def _generate_probe_ngrams(lines: DataFrame) -> DataFrame:
    """Generate every n-gram that could be a segment of an equal-length or longer matching line."""
    return _hash_ngrams(lines.withColumn("width", explode("widths")))


def _hash_ngrams(lines: DataFrame) -> DataFrame:
    """Return one row per word offset (``place``), with a 48-bit hash of the next ``width`` words as ``bucket``."""
    ngrams = lines.withColumn(
        "place", explode(sequence(lit(0), F.expr("size - width"), lit(1)))
    )
    codes = F.expr(
        f"substring(codes, place * {_CODE_BYTES} + 1, width * {_CODE_BYTES})"
    )
    return ngrams.withColumn("bucket", shiftright(xxhash64(codes), 16))


def _find_skewed_buckets(lines: DataFrame) -> DataFrame:
    """Sample the n-grams to find buckets larger than a quarter of a bin. Sampling error affects performance only."""
    sample_interval = max(_BIN_RUNS // 256, 1)
    counts = (
        _generate_probe_ngrams(lines)
        .filter(F.hash("id", "place") % sample_interval == 0)
        .groupBy("bucket")
        .count()
    )
    buckets = counts.filter(col("count") * sample_interval > _BIN_RUNS // 4).select(
        "bucket", lit(True).alias("oversized")
    )
    buckets = checkpoint_to_storage(buckets, "buckets")
    return broadcast(buckets) if buckets.count() <= _MOST_BROADCAST_BUCKETS else buckets


@dataclass(frozen=True)
class _EntryCodec:
    """Packs an n-gram into a single integer ``entry`` assigned to a ``bin``, and unpacks it.

    Some bits of the bucket hash select the bin, and others form the mark, which identifies the bucket within that bin.
    Buckets may therefore collide, but never split. From the most significant bit, an entry holds the mark, the line id,
    the line size, the n-gram offset and an is-segment flag. N-grams from skewed buckets are salted across all bins,
    with mark 0.
    """

    tasks: int
    id_shift: int
    mark_shift: int
    marks: int
    bins: int

    @classmethod
    def of(cls, lines: DataFrame) -> _EntryCodec:
        """Build a codec with bit fields sized for these lines, leaving the remaining bits for the mark."""
        stat_exprs = (
            f"max(id div {_IDS_PER_TASK})",
            f"max(id % {_IDS_PER_TASK})",
            "max(size)",
            "sum(size)",
        )
        num_tasks, rows_per_task, max_size, total_words = lines.selectExpr(
            *(f"zeroifnull({expr}) + 1" for expr in stat_exprs)
        ).first()
        id_shift = (_LONG_LINE_WORDS**2 + max_size).bit_length() + 1
        mark_shift = id_shift + (num_tasks * rows_per_task).bit_length()
        num_marks = 1 << min(63 - mark_shift, 24)
        # Use enough bins that most marks in a bin stay unused and the load is balanced across partitions.
        num_partitions = int(
            lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_bins = max(
            math.ceil(total_words / min(_BIN_RUNS, num_marks / 4)), 16 * num_partitions
        )
        return cls(num_tasks, id_shift, mark_shift, num_marks, num_bins)

    def pack(self, ngrams: DataFrame) -> DataFrame:
        mark_sql = f"if(oversized, 0, bucket & {self.marks - 1})"
        line_id_sql = f"id % {_IDS_PER_TASK} * {self.tasks} + id div {_IDS_PER_TASK}"
        position_sql = f"bigint(least(size, {_LONG_LINE_WORDS}) * {_LONG_LINE_WORDS} + place) * 2 + int(is_segment)"
        return ngrams.selectExpr(
            f"pmod(if(oversized, xxhash64(id, place), bucket div {self.marks}), {self.bins}) AS bin",
            f"shiftleft({mark_sql}, {self.mark_shift}) | shiftleft({line_id_sql}, {self.id_shift}) | ({position_sql}) AS entry",
        )

    def mark(self, entry: Column) -> Column:
        return shiftright(entry, self.mark_shift)

    def unpack(self, side: str) -> dict[str, Column]:
        """Decode ``entry`` into ``id``, ``size`` and ``place``, all prefixed by ``side``. Long line sizes are capped."""
        line_id_sql = (
            f"shiftright({side}entry & {2**self.mark_shift - 1}, {self.id_shift})"
        )
        position_sql = f"shiftright({side}entry & {2**self.id_shift - 1}, 1)"
        size_sql = f"least({position_sql} div {_LONG_LINE_WORDS}, {_LONG_LINE_WORDS})"
        return {
            f"{side}id": F.expr(
                f"{line_id_sql} % {self.tasks} * {_IDS_PER_TASK} + {line_id_sql} div {self.tasks}"
            ),
            f"{side}size": F.expr(size_sql),
            f"{side}place": F.expr(f"{position_sql} - {size_sql} * {_LONG_LINE_WORDS}"),
        }


def _neighbours(ngrams: DataFrame, packing: _EntryCodec) -> DataFrame:
    """Pair each segment ``entry`` with every ``other_entry`` in its bucket, and each hot-bucket n-gram with null."""
    bins = (
        packing.pack(ngrams).groupBy("bin").agg(collect_list("entry").alias("unsorted"))
    )
    bins = with_columns_evaluated_once(bins, entries=sort_array("unsorted"))
    exploded = bins.select("entries", posexplode("entries").alias("index", "entry"))
    index = col("index")
    mark = packing.mark(col("entry"))

    def in_same_bucket(other_index: Column) -> Column:
        return packing.mark(get("entries", other_index)).eqNullSafe(mark)

    # A bucket is hot if its indices span two multiples of ``_CROWD``. Each entry only needs to probe the nearest four.
    probes = [
        in_same_bucket(index - index % _CROWD + step * _CROWD) for step in (-1, 0, 1, 2)
    ]
    is_hot = (mark == 0) | probes[0] | probes[1] & probes[2] | probes[3]
    scan_radius = when(
        in_same_bucket(index - 4) | in_same_bucket(index + 4), 2 * _CROWD
    ).otherwise(3)
    exploded = exploded.filter(
        (mark == 0) | in_same_bucket(index - 1) | in_same_bucket(index + 1)
    )
    exploded = with_columns_evaluated_once(
        exploded, reach=when(~is_hot, scan_radius)
    ).filter("reach IS NULL OR entry & 1 = 1")
    pairs = exploded.withColumn(
        "other_index", F.expr("explode_outer(sequence(index - reach, index + reach))")
    )
    pairs = pairs.filter(isnull("reach") | in_same_bucket(col("other_index")))
    return with_columns_evaluated_once(
        pairs, other_entry=get("entries", "other_index")
    ).select("entry", "other_entry")


def _meetings(
    lines: DataFrame,
    oversized: DataFrame,
    packing: _EntryCodec,
    config: LineMatchConfig,
    bucket_filter: Column,
) -> DataFrame:
    """For each possible match, count the ``segments`` of line ``id`` that occur ``lag`` words earlier in ``other_id``.

    Hot buckets produce no pairs. Instead, rows with a null ``other_id`` count a line's ``segments`` in hot buckets.
    These rows divide the line into blocks of full segment width, 64 per ``stretch``, and ``blocks`` is a bitmask of
    those in which a hot n-gram starts.
    """
    ngrams = _generate_probe_ngrams(
        lines.withColumn("own_width", _segment_width(col("size"), config))
    ).filter(bucket_filter)
    ngrams = ngrams.withColumn(
        "is_segment", F.expr("width = own_width AND place % width = 0")
    )
    pairs = _neighbours(join_by_id(ngrams, oversized, "bucket", "left"), packing)
    pairs = with_columns_evaluated_once(
        with_columns_evaluated_once(pairs, **packing.unpack("")),
        **packing.unpack("other_"),
    )
    pairs = pairs.withColumn("lag", F.expr("place - other_place"))
    min_other_size = math.floor(_LONG_LINE_WORDS * config.min_similarity)
    needs_size_lookup = F.expr(
        f"size = {_LONG_LINE_WORDS} AND other_size >= {min_other_size} AND id <> other_id"
    )
    filtered = pairs.filter(
        isnull("other_entry") | needs_size_lookup | _passes_position_filter(config)
    )
    block_sql = f"(place div {_SEGMENT_WORDS})"
    return filtered.groupBy(
        "id",
        "size",
        "other_id",
        "other_size",
        "lag",
        F.expr(f"{block_sql} div 64 AS stretch"),
    ).agg(
        F.expr("sum(entry & 1) AS segments"),
        F.expr(f"bit_or(shiftleft(1L, int({block_sql} % 64))) AS blocks"),
    )


def _passes_position_filter(config: LineMatchConfig) -> Column:
    """Check that the other line is not longer and that the allowed edits can shift a segment by ``lag``."""
    # An edit changes the line size by at most one. The same bound applies to the number of words before an intact
    # n-gram minus the number after it.
    min_edits = F.expr(
        "greatest(size - other_size, abs(2 * lag - (size - other_size)))"
    )
    is_ordered = F.expr("size > other_size OR size = other_size AND id > other_id")
    return is_ordered & (min_edits <= config.allowed_edits(col("size")))


def _resolve_long_line_sizes(
    collisions: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Look up the actual sizes of long lines and drop the collisions that then fail the position filter."""
    is_long = col("size") >= _LONG_LINE_WORDS
    sizes = lines.filter(is_long).selectExpr("id", "size AS words")
    resolved = join_by_id(
        join_by_id(collisions.filter(is_long), sizes, "id"),
        _add_other_prefix(sizes),
        "other_id",
        "left",
    )
    resolved = resolved.withColumns(
        {"size": col("words"), "other_size": coalesce("other_words", "other_size")}
    )
    resolved = resolved.filter(
        isnull("other_id") | _passes_position_filter(config)
    ).select(collisions.columns)
    return collisions.filter(~is_long).union(checkpoint_to_storage(resolved, "sized"))


def _find_candidates(
    collisions: DataFrame, config: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs that may share enough segments, and the ids of lines that may match via hot buckets alone."""
    size = col("size")
    segments = F.sum("segments").alias("segments")
    hot_counts = (
        collisions.filter("other_id IS NULL")
        .repartition("id")
        .groupBy("id", "size", "stretch")
    )
    hot_counts = hot_counts.agg(segments, bit_count(bit_or("blocks")).alias("blocks"))
    hot_counts = checkpoint_to_storage(
        hot_counts.groupBy("id", "size").agg(segments, F.sum("blocks").alias("blocks")),
        "crowds",
    )
    pairs = (
        collisions.filter("other_id IS NOT NULL")
        .groupBy("id", "size", "other_id")
        .agg(segments)
    )
    pairs = join_by_id(
        pairs, hot_counts.selectExpr("id", "segments AS untried"), "id", "left"
    )
    required_segments = floor(
        size / _segment_width(size, config)
    ) - config.allowed_edits(size)
    pairs = pairs.filter(
        col("segments") + zeroifnull("untried") >= required_segments
    ).select("id", "size", "other_id")
    # Lower bound on intact segments for lines of at least this size. They don't overlap, so each starts in its own block.
    min_intact_segments = floor(
        size * (1 / _SEGMENT_WORDS - (1 - config.min_similarity))
    )
    return checkpoint_to_storage(pairs, "candidates"), hot_counts.filter(
        col("blocks") >= min_intact_segments
    ).select("id")


def _with_rare_words(
    lines: DataFrame, wanted: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the lines in ``wanted`` with a sketch and their k + 1 ``rarest`` words, where k is the allowed edits.

    Each word is encoded as ``level * _NUM_WORD_CODES + code``. The level is the log-scaled frequency of the word in
    these lines, so the level lookup table needs only one byte per code. Only words that occur once have level 0.
    """
    lines = checkpoint_to_storage(lines.join(wanted, "id", "left_semi"), "wanted")
    words = _hash_ngrams(lines.withColumn("width", lit(1)))
    words = words.selectExpr("id", f"int(bucket & {_NUM_WORD_CODES - 1}) AS code")
    levels = words.groupBy(col("code").alias("id")).agg(
        F.expr("ceil(log(1.25, count(*))) AS level")
    )
    levels_by_code = sort_array(collect_list(col("id") * 256 + zeroifnull("level")))
    level_lookup = lines.sparkSession.range(_NUM_WORD_CODES).join(levels, "id", "left")
    level_lookup = level_lookup.agg(
        transform(levels_by_code, lambda entry: (entry % 256).cast("tinyint"))
    ).scalar()
    words = words.withColumn(
        "word", get(level_lookup, "code") * _NUM_WORD_CODES + col("code")
    )
    rarest = F.slice(
        sort_array(collect_list("word")), 1, config.allowed_edits(count("*")) + 1
    )
    sketch_template = (
        "bit_or(if(code div 64 % 4 = {}, shiftleft(1L, code % 64), 0)) AS {}"
    )
    sketch = (
        F.expr(sketch_template.format(*part)) for part in enumerate(_SKETCH_COLUMNS)
    )
    return lines.drop("codes").join(
        words.groupBy("id").agg(rarest.alias("rarest"), *sketch), "id"
    )


def _members(lines: DataFrame) -> DataFrame:
    """Assign each line to a ``bucket`` per rare word that occurs more than once, with its count of ``rarer`` words."""
    exploded = lines.select("*", posexplode("rarest").alias("rarer", "word"))
    exploded = exploded.filter(
        f"word >= {_NUM_WORD_CODES} AND NOT word <=> get(rarest, rarer - 1)"
    )
    return exploded.selectExpr(
        f"word % {_NUM_WORD_CODES} AS bucket",
        "id",
        "size",
        "rarer",
        "xxhash64(line) AS label",
        *_SKETCH_COLUMNS,
    )


def _pair_with_bucket_leaders(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Pair the members of each hot bucket with a leader, which connects most of a large cluster at linear cost.

    Members share a leader if they have a similar word count, excluding their rarer words. The member with the fewest
    rarer words is the leader, since it is the most likely original of the others.
    """
    members = _members(lines).withColumn(
        "bucket", F.expr(f"floor(log(1.25, size - rarer)) * {_NUM_WORD_CODES} + bucket")
    )
    leaders = members.groupBy("bucket").agg(
        min_by("id", "rarer").alias("other_id"), count("*").alias("crowd")
    )
    leaders = checkpoint_to_storage(
        leaders.filter(col("crowd") > _CROWD).drop("crowd"), "leaders"
    )
    pairs = join_by_id(members, leaders, "bucket").filter("id <> other_id")
    other_lines = _add_other_prefix(
        lines.select("id", "size", lit(0).alias("rarer"), *_SKETCH_COLUMNS)
    )
    return (
        join_by_id(pairs, other_lines, "other_id")
        .filter(_passes_candidate_filter(config))
        .select("id", "size", "other_id")
    )


def _find_largest_groups(members: DataFrame) -> DataFrame:
    """Return the most common cluster ``label`` in each hot bucket as ``largest``."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        max_by("label", "count").alias("largest"), F.sum("count").alias("crowd")
    )
    return buckets.filter(col("crowd") > _CROWD).drop("crowd")


def _find_cross_group_pairs(
    members: DataFrame,
    largest: DataFrame,
    config: LineMatchConfig,
    bucket_filter: Column,
) -> DataFrame:
    """Return all pairs in the selected buckets that could link two clusters. ``label`` identifies a member's cluster.

    Members of a hot bucket's largest cluster are never joined to each other.
    """
    members = members.filter(bucket_filter).join(
        broadcast(largest.filter(bucket_filter)), "bucket", "left"
    )
    members = members.withColumn("inside", F.expr("label <=> largest"))
    pairs = members.filter("NOT inside").join(
        _add_other_prefix(members), F.expr("bucket = other_bucket")
    )
    pairs = pairs.filter(
        F.expr("other_inside OR other_label < label") & _passes_candidate_filter(config)
    )
    return pairs.select("id", "size", "other_id").distinct()


def _passes_candidate_filter(config: LineMatchConfig) -> Column:
    """Build an overlap filter that matching lines always pass in the bucket of their rarest unedited word.

    A line's overlap excludes all its rarer words, and at least one word for each bit set only in its own sketch.
    """
    max_size = greatest("size", "other_size")

    def has_enough_overlap(prefix: str, other_prefix: str) -> Column:
        unshared_bits_sql = " + ".join(
            f"bit_count({prefix}{column} & ~{other_prefix}{column})"
            for column in _SKETCH_COLUMNS
        )
        return F.expr(
            f"{prefix}size - greatest({prefix}rarer, {unshared_bits_sql})"
        ) >= max_size - config.allowed_edits(max_size)

    return has_enough_overlap("", "other_") & has_enough_overlap("other_", "")


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _cluster_matching_lines(
    pairs: DataFrame,
    lines: DataFrame,
    config: LineMatchConfig,
    runner: _MultiPassRunner,
    known_clusters: DataFrame | None = None,
) -> DataFrame:
    """Verify the pairs and return each ``line`` connected to an earlier one, with the earliest as ``root``.

    Lines in ``known_clusters`` are represented by their cluster's root.
    """

    def build_clusters() -> DataFrame:
        edges = _verified(pairs, lines, config, runner)
        if known_clusters is not None:
            edges = _map_to_roots(
                _map_to_roots(edges, known_clusters, "line"),
                known_clusters,
                "other_line",
            )
        return find_connected_components(edges, "line", "other_line").toDF(
            "line", "root"
        )

    return checkpoint_with_cleanup(lines.sparkSession, build_clusters, "groups")


def _map_to_roots(rows: DataFrame, groups: DataFrame, line: str) -> DataFrame:
    """Replace each line in the given column with the root (earliest line) of its cluster."""
    joined = join_lookup(rows, groups.toDF(line, "root"), [line], "left")
    return joined.withColumn(line, coalesce("root", line)).drop("root")


def _verified(
    pairs: DataFrame,
    lines: DataFrame,
    config: LineMatchConfig,
    runner: _MultiPassRunner,
) -> DataFrame:
    """Return the candidate pairs that match. Each pair shuffles ``size`` codes, so large inputs need several passes."""
    pairs, lines = checkpoint_to_storage(pairs.distinct(), "pairs"), lines.drop("size")
    max_edits = config.allowed_edits(
        greatest(length("codes"), length("other_codes")) / _CODE_BYTES
    )
    is_match = _is_within_edit_distance(col("codes"), col("other_codes"), max_edits)

    def verify_pairs(bucket_filter: Column) -> DataFrame:
        batch = pairs.withColumn("bucket", xxhash64("id", "other_id")).filter(
            bucket_filter
        )
        with_codes = join_by_id(
            join_by_id(batch, lines, "id"), _add_other_prefix(lines), "other_id"
        )
        return (
            with_columns_evaluated_once(with_codes, matches=is_match)
            .filter("matches")
            .select("line", "other_line")
        )

    return runner.run(verify_pairs, _total_size(pairs), "matches")


def _is_within_edit_distance(
    codes: Column, other_codes: Column, max_edits: Column
) -> Column:
    """Check whether the word-level edit distance between two lines is at most ``max_edits``.

    A linear-time fast path compares two words at a time and resolves most equal-length lines. The rest fall back to
    Levenshtein distance.
    """
    step = lit(2 * _CODE_BYTES)
    starts = sequence(lit(1), length(codes), step)
    mismatches = F.filter(
        starts,
        lambda start: codes.substr(start, step) != other_codes.substr(start, step),
    )
    matches_by_substitution = (length(codes) == length(other_codes)) & (
        2 * F.size(mismatches) <= max_edits
    )
    distance = call_function(
        "levenshtein", decode(codes, "UTF-32"), decode(other_codes, "UTF-32"), max_edits
    )
    return matches_by_substitution | (distance >= 0)
