"""Exact set-similarity join of word patterns with text blocks, using built-in Spark functions.

Patterns and blocks are sets of tokens, which are shingles of one or more words. A block contains a
pattern if they share at least ``required`` tokens. The join follows PPJoin (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008):

1. Tokens are ordered by corpus frequency, rarest first.
2. Prefix filter: a containing block must have one of a pattern's size - required + 1 rarest
   tokens, so blocks are extracted only around those. The rest of the corpus is never shuffled.
3. Length filter: the block must have enough tokens from the pattern vocabulary.
4. Positional filter: the shared prefix tokens, plus the tokens remaining on the shorter side after
   the last shared one, must reach the required overlap.
5. The remaining candidate pairs are verified by counting their exact overlap.

Patterns are broadcast in batches of bounded size, each of which takes two scans of the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from funnelmart.functions.columns import ascii_lower, case_when
from funnelmart.llm.corpus import row_key, text_or_empty
from funnelmart.session import write_scratch

# Maximum tokens per pattern batch. Each token takes about 30 bytes in a broadcast.
BATCH_TOKENS = 2_000_000

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_BLOCK_SHAPE_COLUMNS = ["shingle_words", "block_words", "stride"]


@dataclass(frozen=True)
class ContainmentResult:
    """The result of ``find_contained_patterns``.

    ``documents`` has the ``key`` and ``n_words`` of every input row. ``matches`` has one row per
    key, block and contained pattern, with the block's ``start`` offset, its words as ``block``, the
    ``containment`` score from 0 to 1, and the pattern's columns.
    """

    documents: DataFrame
    matches: DataFrame


def split_normalized_words(text: Column) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    is_ascii = length(text) == octet_length(text)
    lowered = when(is_ascii, lower(text)).otherwise(ascii_lower(text))
    return regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)


def _distinct_shingles(words_col: str) -> Column:
    width = col("shingle_words")
    starts = F.slice(words_col, 1, greatest(size(words_col) - width + 1, lit(0)))
    shingles = transform(
        starts, lambda _, i: array_join(F.slice(words_col, i + 1, width), " ")
    )
    return array_distinct(shingles)


def _shingle_hash(words: Column, position: Column, widths: Sequence[int]) -> Column:
    """Hash the shingle at ``position`` for the corpus scans. Collisions only add candidates."""
    lookahead = [get(words, position + offset) for offset in range(max(widths))]
    return case_when(
        (col("shingle_words") == n, xxhash64(*lookahead[:n])) for n in widths
    )


def _explode_word_positions(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per word and shingle width. Texts without words get a null ``place``."""
    width = explode(lit(list(widths))) if len(widths) > 1 else lit(widths[0])
    return (
        docs.select(
            row_key().alias("key"),
            split_normalized_words(text_or_empty()).alias("words"),
        )
        .select("key", "words", posexplode_outer("words").alias("place", "word"))
        .withColumn("shingle_words", width)
        .withColumn("hash", _shingle_hash(col("words"), col("place"), widths))
    )


def _build_vocabulary(
    docs: DataFrame, patterns: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return each pattern ``token`` with its ``hash`` and its corpus frequency as ``count``."""
    tokens = write_scratch(
        patterns.select("shingle_words", explode("tokens").alias("token"))
        .distinct()
        .select(
            "token", _shingle_hash(split("token", " "), lit(0), widths).alias("hash")
        )
    )
    occurrences = _explode_word_positions(docs, widths).join(
        broadcast(tokens.select("hash")), "hash", "left_semi"
    )
    token_counts = tokens.join(occurrences.groupBy("hash").count(), "hash", "left")
    return write_scratch(token_counts.withColumn("count", zeroifnull("count")))


def _rank_tokens_by_rarity(token_sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode each set into its in-vocabulary tokens, ranked rarest first.

    ``left`` is the number of tokens remaining in that order, including the current ``token``.
    """
    group_cols = [name for name in token_sets.columns if name != "tokens"]
    return (
        token_sets.select(*group_cols, explode("tokens").alias("token"))
        .join(vocabulary, "token")
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list(struct("count", "token", "hash"))).alias("ordered")
        )
        .select(*group_cols, size("ordered").alias("size"), posexplode("ordered"))
        .withColumn("left", col("size") - col("pos"))
        .select(*group_cols, "size", "col.token", "col.hash", "left")
    )


def _scan_prefix_tokens(
    docs: DataFrame, prefixes: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the context around each prefix token occurrence, and every document's word count."""
    prefix_hashes = prefixes.select("hash", *_BLOCK_SHAPE_COLUMNS).distinct()
    position = col("place")
    lookback = col("block_words") - col("shingle_words")
    is_first = (zeroifnull(position) == 0) & (col("shingle_words") == widths[0])
    block_shapes = prefix_hashes.groupBy("hash").agg(
        collect_list(struct(*_BLOCK_SHAPE_COLUMNS)).alias("shapes"),
        F.max(lookback).alias("before"),
        F.max("block_words").alias("after"),
    )
    context_start = greatest(position - col("before"), lit(0))
    return (
        _explode_word_positions(docs, widths)
        .join(broadcast(block_shapes), "hash", "left")
        .filter(is_first | isnotnull("after"))
        .select(
            "key",
            when(is_first, size("words")).cast("long").alias("n_words"),
            "place",
            "shapes",
            context_start.alias("origin"),
            F.slice(
                "words", context_start + 1, position + col("after") - context_start
            ).alias("around"),
        )
    )


def _build_candidate_blocks(contexts: DataFrame) -> DataFrame:
    """Return the distinct blocks that contain a prefix token, aligned to their stride."""
    position = col("place")
    stride = col("stride")
    start = col("start")
    min_start = greatest(position + col("shingle_words") - col("block_words"), lit(0))
    max_start = position - position % stride
    block = F.slice("around", start - col("origin") + 1, col("block_words"))
    return (
        contexts.select("key", "place", "origin", "around", inline("shapes"))
        .filter(max_start >= min_start)
        .withColumn("start", explode(sequence(max_start, min_start, -stride)))
        .select("key", "start", *_BLOCK_SHAPE_COLUMNS, block.alias("block"))
        .distinct()
    )


def _match_pattern_batch(docs: DataFrame, patterns: DataFrame) -> ContainmentResult:
    widths = sorted(
        width for (width,) in patterns.select("shingle_words").distinct().collect()
    )
    widths = widths or [1]
    vocabulary = _build_vocabulary(docs, patterns, widths)
    min_overlap = col("required")
    ranked_tokens = _rank_tokens_by_rarity(
        patterns.select("pattern", "required", *_BLOCK_SHAPE_COLUMNS, "tokens"),
        vocabulary,
    )
    prefixes = ranked_tokens.filter(col("left") >= min_overlap).drop("size")
    prefixes = write_scratch(prefixes.withColumnRenamed("left", "pattern_left"))
    contexts = write_scratch(_scan_prefix_tokens(docs, prefixes, widths))
    # Deduplicate blocks by content hash so that repeated passages are filtered and verified once.
    block_hash = unhex(md5(concat_ws(" ", *_BLOCK_SHAPE_COLUMNS, "block"))).alias(
        "wording"
    )
    blocks = write_scratch(_build_candidate_blocks(contexts).select(block_hash, "*"))
    unique_blocks = (
        blocks.drop("key", "start")
        .distinct()
        .withColumn("tokens", _distinct_shingles("block"))
    )
    candidates = (
        _rank_tokens_by_rarity(unique_blocks.drop("block"), vocabulary)
        .join(prefixes, ["token", "hash", *_BLOCK_SHAPE_COLUMNS])
        .filter(col("size") >= min_overlap)
        .groupBy("wording", "pattern", "required")
        .agg((count("*") - 1 + F.min(least("left", "pattern_left"))).alias("at_most"))
        .filter(col("at_most") >= min_overlap)
    )
    overlap = size(array_intersect("tokens", "block_tokens"))
    verified = (
        candidates.select("wording", "pattern")
        .join(
            unique_blocks.select("wording", col("tokens").alias("block_tokens")),
            "wording",
        )
        .join(patterns, "pattern")
        .filter(overlap >= min_overlap)
        .withColumn("containment", overlap / size("tokens"))
        .drop("tokens", "block_tokens", "required", *_BLOCK_SHAPE_COLUMNS)
    )
    return ContainmentResult(
        contexts.filter(isnotnull("n_words")).select("key", "n_words"),
        blocks.join(write_scratch(verified), "wording").drop("wording"),
    )


def _split_pattern_batches(
    patterns: DataFrame, batch_tokens: int
) -> Iterator[DataFrame]:
    """Hash-partition patterns into batches of at most ``batch_tokens`` tokens.

    A batch with a single pattern may exceed the limit.
    """
    token_count, num_batches = F.sum(size("tokens")), 1
    while True:
        batch_id = pmod(xxhash64("pattern"), lit(num_batches))
        sizes = patterns.groupBy(batch_id).agg(
            when(count("*") > 1, token_count).alias("size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= batch_tokens:
            return (patterns.filter(batch_id == i) for i in range(num_batches))
        num_batches = math.ceil(num_batches * max_size / batch_tokens)


def find_contained_patterns(
    docs: DataFrame, patterns: DataFrame, batch_tokens: int = BATCH_TOKENS
) -> ContainmentResult:
    """Find every text block that contains at least a ``threshold`` fraction of a pattern's tokens.

    Each pattern needs a unique ``pattern`` id and a ``words`` array of at least ``shingle_words``
    words. It is compared with blocks of ``block_words`` words that start every ``stride`` words;
    the last blocks of a text are shorter. Other pattern columns are passed through.
    """
    # The epsilon stops floating-point error from rounding a product such as 0.7 * 10 up to 8.
    min_overlap = greatest(ceil(col("threshold") * size("tokens") - 1e-9), lit(1))
    token_sets = write_scratch(
        patterns.withColumn("tokens", _distinct_shingles("words")).withColumn(
            "required", min_overlap
        )
    )
    results = [
        _match_pattern_batch(docs, batch)
        for batch in _split_pattern_batches(token_sets, batch_tokens)
    ]
    matches = reduce(DataFrame.unionByName, (result.matches for result in results))
    return ContainmentResult(results[0].documents, matches)
