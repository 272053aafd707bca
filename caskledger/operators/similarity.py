"""An exact edit-distance join that avoids comparing all pairs.

Uses the chunk and gram filter from Qin et al., "Efficient Exact Edit Similarity Query Processing
with the Asymmetric Signature Scheme" (2011). Each probe is split into disjoint chunks. ``d`` edits
alter at most ``d`` chunks, so one of any ``d + 1`` appears unchanged in a match, shifted by at most
``d`` positions. Choosing the rarest chunks prevents common substrings from generating candidates.
Most remaining false positives are pruned by character counts within the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join
from caskledger.operators.running import top_n_per_group
from caskledger.operators.skew import get_shuffle_partitions

_CHUNK = 4
# Targets that share an n-gram are salted into slices of about this many rows.
_SLICE = 500
# Bitmaps of the characters that occur in a label at least once, twice and three times.
_COUNT_COLUMNS = ("once", "twice", "thrice")


def fuzzy_match_labels(
    probes: DataFrame, targets: DataFrame, blocking_key: str, max_edits: int
) -> DataFrame:
    """Pair each probe ``label`` with every ``match`` in the same block within ``max_edits``.

    Both inputs need the ``blocking_key`` column and ``label``. The result includes ``distance``.
    """
    # These stages are CPU-heavy for their input size, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(probes)
    label_keys = [blocking_key, "label"]
    # Labels can be long, so chunks and n-grams reference them by digest.
    digest = F.unhex(F.md5("label"))
    probes, targets = (
        df.select(label_keys)
        .repartition(num_partitions, *label_keys)
        .distinct()
        .withColumn(side, digest)
        for df, side in ((probes, "probe"), (targets, "target"))
    )

    # Identical padding on both sides preserves the edit distance. It gives short probes enough
    # chunks, and gives targets an n-gram at every position a chunk could have shifted to.
    padded_length = F.greatest(
        F.length("label") + _CHUNK - 1, F.lit((max_edits + 1) * _CHUNK)
    )
    chunks = _explode_ngrams(probes, "probe", f"(.{{{_CHUNK}}})", padded_length)
    ngrams = _explode_ngrams(
        targets, "target", f"(?=(.{{{_CHUNK}}})).", padded_length + 2 * max_edits
    )

    ngram_keys = [blocking_key, "gram"]
    frequencies = ngrams.groupBy(ngram_keys).count()
    chunk_counts = lookup_join(chunks, frequencies, ngram_keys)
    rarest_chunks = top_n_per_group(
        chunk_counts, [blocking_key, "probe"], ["count", "probe_piece"], max_edits + 1
    )

    num_slices = F.ceil(F.col("count") / _SLICE)
    replicated_chunks = rarest_chunks.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    salted_ngrams = lookup_join(
        ngrams, frequencies.filter(num_slices > 1), ngram_keys
    ).withColumn("slice", F.zeroifnull(F.pmod(F.hash("target"), num_slices)))
    join_keys = [*ngram_keys, "slice"]
    candidates = (
        replicated_chunks.repartition(num_partitions, *join_keys)
        .join(
            salted_ngrams.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .filter(
            F.abs(F.col("target_piece") - F.col("probe_piece") * _CHUNK) <= max_edits
        )
        .filter(_edit_distance_prefilter(max_edits))
        .select(blocking_key, "probe", "target")
        .distinct()
    )
    labelled = lookup_join(candidates, probes, [blocking_key, "probe"])
    pairs = lookup_join(
        labelled, targets.withColumnRenamed("label", "match"), [blocking_key, "target"]
    )
    distance = F.levenshtein("label", "match", max_edits).alias("distance")
    return pairs.select(blocking_key, "label", "match", distance).filter(
        "distance >= 0"
    )


def _explode_ngrams(
    labels: DataFrame, side: str, pattern: str, padded_length: Column
) -> DataFrame:
    """Explode padded labels into indexed n-grams, with each label's length and character counts."""

    def update_bitmaps(acc: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(character) % 64
        )
        return F.struct(
            acc.once.bitwiseOR(bit).alias("once"),
            acc.twice.bitwiseOR(acc.once.bitwiseAND(bit)).alias("twice"),
            acc.thrice.bitwiseOR(acc.twice.bitwiseAND(bit)).alias("thrice"),
        )

    characters = F.regexp_extract_all("label", F.lit("(?s)(.)"))
    empty_bitmaps = F.struct(
        *[F.lit(0).cast("long").alias(name) for name in _COUNT_COLUMNS]
    )
    ngrams = F.regexp_extract_all(
        F.rpad("label", padded_length, " "), F.lit(f"(?s){pattern}")
    )
    return (
        labels.withColumn(
            "tallies", F.aggregate(characters, empty_bitmaps, update_bitmaps)
        )
        .withColumns(
            {
                f"{side}_{name}": F.zeroifnull(f"tallies.{name}")
                for name in _COUNT_COLUMNS
            }
        )
        .withColumn(f"{side}_length", F.length("label"))
        .select("*", F.posexplode(ngrams).alias(f"{side}_piece", "gram"))
        .drop("label", "tallies")
    )


def _edit_distance_prefilter(max_edits: int) -> Column:
    """Prefilter pairs: an edit changes at most two character counts, or one and the length."""
    length_diff = F.abs(F.col("probe_length") - F.col("target_length"))
    count_diffs = (
        F.expr(f"bit_count(probe_{name} ^ target_{name})") for name in _COUNT_COLUMNS
    )
    return (length_diff <= max_edits) & (sum(count_diffs, length_diff) <= 2 * max_edits)
