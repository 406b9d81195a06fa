"""Detect benchmark contamination in training documents using only DataFrame operations.

Each document window with the length of a benchmark item gets a 64-bit SimHash (Charikar, 2002).
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) pairs it with every item of that length whose
fingerprint is within a Hamming radius, and the candidates are verified by exact shingle similarity.

Only windows that consist mostly of benchmark shingles can reach the threshold, so only those are
fingerprinted. The texts are read once and never shuffled.

Verbatim partial matches are looked up by a hash of their shingles. All parts have the same length, so
a Hamming search would pair each window with a constant fraction of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    arrays_zip,
    bit_count,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.functions.expressions import evaluate_once
from spokewise.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    text_or_empty,
    with_findings,
    without,
)
from spokewise.operators.skew import skew_join
from spokewise.workspace import write_through

_SIMHASH_BITS = 64
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Weight of the rarest shingles. Weights are integers so that sums don't depend on aggregation order.
_MAX_WEIGHT = 1000
_WINDOW_KEY = (*DOCUMENT_KEY, "size", "start")


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and search parameters for detecting copies of benchmark items."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    # Leaks may be partial, so also search for lines of at least this many words that are unique to one item.
    min_line_words: int = 8
    # At the minimum similarity, the Hamming distance averages 7 bits and exceeds 15 in 1 of 1,000 cases.
    radius: int = 15
    blocks: int = 8
    # Tables derived from the benchmark are broadcast up to this row count and shuffled above it.
    max_broadcast_rows: int = 1_000_000
    # This many consecutive words unique to one item also count as a leak, at any position in the item.
    part_words: int = 13

    def __post_init__(self) -> None:
        if (
            self.blocks not in (4, 8, 16)
            or not 0 <= self.radius < _SIMHASH_BITS
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "expected 4, 8 or 16 blocks, a radius below 64 and a similarity in (0, 1]"
            )
        if self.part_words < self.shingle_words:
            raise ValueError("a part must be at least as long as a shingle")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked ``item_id``, with the best matching window.

    Columns are ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, ``first_word`` and ``n_words``.
    Ties go to the longest window, then the earliest. Words are lowercased runs of letters and digits.
    Similarity is the weighted Jaccard similarity of the window's and the item's shingle multisets.
    An item's shingle has weight ``1 / (1 + ln n)`` if it occurs in ``n`` distinct items, and each
    extra shingle in the window has weight 1. If neither the item nor one of its lines matches,
    the first verbatim partial match is reported, with a similarity of 1.

    Null texts, empty texts and items shorter than a shingle never match. Texts are never truncated.
    Null ids are treated like any other id, and duplicate rows count once. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    passages = write_through(_passages(items, rules))
    shingles = write_through(_build_weighted_shingles(items, passages, rules))
    n_shingles = shingles.count()
    vocabulary = _broadcast_if_small(
        shingles.select("shingle", "size", "weight").distinct(), n_shingles, rules
    )
    hits = write_through(
        _extract_shingles(select_keyed_texts(docs), DOCUMENT_KEY, rules)
        .drop("size")
        .join(vocabulary, "shingle")
    )
    windows = _find_candidate_windows(hits, rules).withColumn(
        "fingerprint", evaluate_once(simhash(col("features")))
    )
    fingerprints = shingles.groupBy("passage", "size").agg(
        simhash(collect_list(struct("shingle", "weight"))).alias("fingerprint"),
        F.sum("weight").alias("passage_weight"),
    )
    passage_counts = shingles.groupBy("passage", "shingle", "weight").agg(
        count("*").alias("in_passage")
    )
    candidates = find_hamming_pairs(windows, write_through(fingerprints), rules)
    verified = _verify_candidates(
        candidates, _broadcast_if_small(passage_counts, n_shingles, rules), rules
    )

    best_match = F.max(
        struct("whole", "similarity", "size", (-col("start")).alias("earliness"))
    ).alias("best")
    matches = verified.join(
        _broadcast_if_small(
            passages.select("passage", "item_id"), passages.count(), rules
        ),
        "passage",
    )
    full_matches = matches.select(
        *_WINDOW_KEY, "item_id", "similarity", lit(True).alias("whole")
    )
    return (
        full_matches.unionByName(
            _find_partial_matches(hits, items, rules).withColumn("whole", lit(False))
        )
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_match)
        .select(
            *DOCUMENT_KEY,
            "item_id",
            "best.similarity",
            (-col("best.earliness")).alias("first_word"),
            (col("best.size") + rules.shingle_words - 1).alias("n_words"),
        )
    )


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add or replace a ``leaks`` column of :func:`find_leaks` results sorted by ``item_id``; null if there are none."""
    leak = struct("item_id", "similarity", "first_word", "n_words")
    by_document = find_leaks(docs, benchmark, rules).groupBy(*DOCUMENT_KEY)
    return with_findings(
        docs, by_document.agg(sort_array(collect_list(leak)).alias("leaks"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, leaving all other rows and columns unchanged."""
    return without(docs, find_leaks(docs, benchmark, rules))


def simhash(features: Column) -> Column:
    """Compute the SimHash of an array of (``shingle``, ``weight``) structs by a weighted majority vote per bit."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        def add_vote(acc: Column, feature: Column) -> Column:
            return acc + feature["weight"] * (getbit(feature["shingle"], bit) * 2 - 1)

        is_set = aggregate(features, lit(0).cast("long"), add_vote) > 0
        return shiftleft(fingerprint, 1).bitwiseOR(is_set.cast("long"))

    return aggregate(
        sequence(lit(_SIMHASH_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )


def find_hamming_pairs(
    probes: DataFrame, entries: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return one row per probe-entry pair with equal ``size`` and ``fingerprint`` values within the Hamming radius.

    By the pigeonhole principle, such a pair differs by at most ``radius // blocks`` bits in some block. Each entry
    is indexed under all values within that distance of its blocks, so probes only need an equi-join.
    """
    width = _SIMHASH_BITS // rules.blocks
    block_radius = rules.radius // rules.blocks
    flip_masks = [
        mask for mask in range(1 << width) if mask.bit_count() <= block_radius
    ]

    def split_blocks(bits: Column) -> Column:
        return array(
            *(
                shiftright(bits, i * width).bitwiseAND((1 << width) - 1)
                for i in range(rules.blocks)
            )
        )

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(split_blocks(col("fingerprint"))).alias("block", "bits")
        )

    neighbours = explode(
        transform(lit(flip_masks), lambda mask: col("bits").bitwiseXOR(mask))
    )
    index = (
        explode_blocks(entries)
        .withColumn("bits", neighbours)
        .withColumnRenamed("fingerprint", "sought")
    )
    n_rows = entries.count() * rules.blocks * len(flip_masks)
    candidates = explode_blocks(probes).join(
        _broadcast_if_small(index, n_rows, rules), ["size", "block", "bits"]
    )
    diff = col("fingerprint").bitwiseXOR(col("sought"))
    first_block = (
        array_position(
            transform(split_blocks(diff), lambda x: bit_count(x) <= block_radius), True
        )
        - 1
    )
    return candidates.filter(
        (bit_count(diff) <= rules.radius) & (col("block") == first_block)
    )


def _broadcast_if_small(
    df: DataFrame, n_rows: int, rules: DecontaminationConfig
) -> DataFrame:
    return broadcast(df) if n_rows <= rules.max_broadcast_rows else df


def _words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_WORD_PATTERN), 0)


def _extract_shingles(
    df: DataFrame, keys: Sequence[str], rules: DecontaminationConfig
) -> DataFrame:
    """Explode each text into ``shingle`` hashes with their ``position``; ``size`` is the text's shingle count."""
    tokenized = df.select(*keys, evaluate_once(_words("text")).alias("words"))
    with_size = tokenized.withColumn(
        "size", greatest(F.size("words") - rules.shingle_words + 1, lit(0))
    )
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, col("size"))
            for offset in range(rules.shingle_words)
        )
    )
    exploded = with_size.select(
        *keys, "size", posexplode(ngrams).alias("position", "stretch")
    )
    return exploded.select(
        *keys, "size", "position", xxhash64("stretch").alias("shingle")
    )


def _passages(items: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Return the search passages: each item's full text and the long lines unique to it, hashed as ``passage``."""
    lines = items.select(
        "item_id",
        xxhash64("text").alias("item"),
        explode(split("text", "\n")).alias("line"),
    )
    lines = lines.filter(F.size(_words("line")) >= rules.min_line_words)
    shared_lines = (
        lines.groupBy("line")
        .agg((F.min("item") != F.max("item")).alias("common"))
        .filter("common")
    )
    unique_lines = skew_join(lines, shared_lines, ["line"], "left_anti").select(
        "item_id", col("line").alias("text")
    )
    return (
        items.unionByName(unique_lines)
        .distinct()
        .withColumn("passage", xxhash64("text"))
    )


def _build_weighted_shingles(
    items: DataFrame, passages: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Return one row per ``shingle`` occurrence in a ``passage``, with its ``weight`` and the passage's ``size``."""
    item_shingles = _extract_shingles(
        items.withColumn("item", xxhash64("text")), ["item"], rules
    )
    weight = F.round(_MAX_WEIGHT / (1 + log(count_distinct("item")))).cast("int")
    shingles = _extract_shingles(
        passages.select("passage", "text").distinct(), ["passage"], rules
    )
    return skew_join(
        shingles,
        item_shingles.groupBy("shingle").agg(weight.alias("weight")),
        ["shingle"],
    ).drop("position")


def _find_candidate_windows(hits: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Return the windows of ``size`` shingles that contain enough hits, with those hits as ``features``.

    Windows start at a hit, since shifting a window to its first hit never lowers its similarity. Shingles
    that occur in no passage of that size are excluded from the fingerprint because they only add noise.
    """
    size, hits_col = col("size"), col("hits")
    min_hits = greatest(floor(size * rules.min_similarity).cast("int"), lit(1))

    def build_window(first_hit: Column, i: Column) -> Column:
        end = first_hit["position"] + size
        window_hits = F.filter(
            F.slice(hits_col, i + 1, size), lambda hit: hit["position"] < end
        )
        return when(get(hits_col, i + min_hits - 1)["position"] < end, window_hits)

    sorted_hits = sort_array(collect_set(struct("position", "shingle", "weight")))
    grouped = hits.groupBy(*DOCUMENT_KEY, "size").agg(sorted_hits.alias("hits"))
    features = explode(array_compact(transform(hits_col, build_window))).alias(
        "features"
    )
    return grouped.select(*DOCUMENT_KEY, "size", features).withColumn(
        "start", col("features")[0]["position"]
    )


def _verify_candidates(
    candidates: DataFrame, counts: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Keep the window-passage pairs whose exact ``similarity`` meets the threshold."""
    keys = (*_WINDOW_KEY, "passage", "passage_weight")
    shingles = candidates.select(*keys, explode("features.shingle").alias("shingle"))
    joined = (
        shingles.groupBy(*keys, "shingle")
        .agg(count("*").alias("in_window"))
        .join(counts, ["passage", "shingle"])
    )
    n_shared = least("in_window", "in_passage")
    union_weight = col("passage_weight") + (col("size") - F.sum(n_shared)) * _MAX_WEIGHT
    scored = joined.groupBy(*keys).agg(
        (F.sum(n_shared * col("weight")) / union_weight).alias("similarity")
    )
    return scored.filter(col("similarity") >= rules.min_similarity)


def _find_partial_matches(
    hits: DataFrame, items: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Find windows that exactly match a part unique to one item; items with the same word sequence count as one."""
    keys = ("item_id", "item")
    parts = _hash_parts(
        _extract_shingles(
            items.withColumn("item", xxhash64(_words("text"))), keys, rules
        ),
        keys,
        rules,
    )
    shared = (
        parts.groupBy("part")
        .agg((F.min("item") != F.max("item")).alias("common"))
        .filter("common")
    )
    unique = write_through(
        skew_join(parts, shared, ["part"], "left_anti")
        .select("part", "item_id")
        .distinct()
    )
    matches = _hash_parts(hits, DOCUMENT_KEY, rules).join(
        _broadcast_if_small(unique, unique.count(), rules), "part"
    )
    return matches.select(*_WINDOW_KEY, "item_id", lit(1.0).alias("similarity"))


def _hash_parts(
    shingles: DataFrame, keys: Sequence[str], rules: DecontaminationConfig
) -> DataFrame:
    """Return the ``start`` and ``part`` hash of each run of ``size`` consecutive shingles (``part_words`` words)."""
    size = rules.part_words - rules.shingle_words + 1
    array_col = col("shingles")

    def build_part(first_shingle: Column, i: Column) -> Column:
        part_hash = xxhash64(F.slice(array_col, i + 1, size)["shingle"]).alias("part")
        is_contiguous = (
            get(array_col, i + size - 1)["position"]
            == first_shingle["position"] + size - 1
        )
        return when(
            is_contiguous, struct(first_shingle["position"].alias("start"), part_hash)
        )

    sorted_shingles = sort_array(collect_set(struct("position", "shingle")))
    grouped = shingles.groupBy(*keys).agg(sorted_shingles.alias("shingles"))
    return grouped.select(
        *keys,
        lit(size).alias("size"),
        inline(array_compact(transform(array_col, build_part))),
    )
