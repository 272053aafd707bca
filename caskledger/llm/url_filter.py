"""Allow or block pages by host and path, without joining the corpus to the rule list.

Each URL generates a few candidate rule keys for each rule shape (host label count, path length).
The candidate keys of all URLs form the universe of a Bloom filter cascade, which provides exact
membership tests against the rule list during the scan.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.llm.bloom_cascade import build_cascade, contains
from caskledger.llm.rows import to_valid_unicode, unpack_row
from caskledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MIN_CASCADE_BYTES = 256


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    cascade_bytes: int = 128 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each ``url``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null path is treated as empty. The
    longest rule takes precedence, then the longest host, then block over allow. Rules with no host
    or an unknown verdict are ignored. Unmatched URLs get ``default``. A URL that is null or lacks
    ``://`` has an empty host and path.

    Broadcasts are capped at ``cascade_bytes``; the default holds about 50 million rules. Larger
    lists are sharded by hash and applied one shard at a time.
    """
    if cascade_bytes < _MIN_CASCADE_BYTES:
        raise ValueError(f"cascade_bytes must be at least {_MIN_CASCADE_BYTES}")
    valid_rules = materialize(_prepare_rules(rules))
    # Collects only one row per (label count, path length), regardless of the number of rules.
    shapes = sorted(valid_rules.select("labels", "characters").distinct().collect())
    parsed = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.regexp_extract(to_valid_unicode("url"), _URL_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(to_valid_unicode("url"), _URL_PATTERN, 2).alias("path"),
    )
    with_candidates = parsed.withColumn("keys", _candidate_rule_keys(shapes))
    with_matches = _add_matching_keys(
        with_candidates, valid_rules.select("key"), cascade_bytes
    )
    best_match = F.array_max(F.transform("fitting", _parse_rule_key))
    return unpack_row(
        with_matches.withColumn("winner", best_match),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _build_rule_key(verdict: Column, host: Column, path: Column) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _parse_rule_key(key: Column) -> Column:
    """Parse a rule key into a struct that sorts by rule precedence."""
    verdict, rule = (F.split(key, " ", 2)[index] for index in range(2))
    host = F.substring_index(rule, "/", 1)
    return F.struct(
        F.length(rule), F.length(host), verdict.alias("verdict"), rule.alias("rule")
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Return the ``key``, host label count and path length of each distinct valid rule."""
    host = _ascii_lower(to_valid_unicode("host"))
    path = to_valid_unicode("path")
    is_well_formed = host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/|\z)")
    valid_rules = rules.filter(
        is_well_formed & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _build_rule_key(F.col("verdict"), host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("characters"),
    )
    return valid_rules.distinct()


def _candidate_rule_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build all rule keys of the given shapes that would match a row's ``host`` and ``path``."""

    def build_keys_for_shape(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        prefix = F.left("path", shape[1])
        return F.array(
            *(
                _build_rule_key(F.lit(verdict), domain, prefix)
                for verdict in (ALLOW, BLOCK)
            )
        )

    shapes_col = F.lit([list(shape) for shape in shapes]).cast("array<array<int>>")
    return F.array_distinct(F.flatten(F.transform(shapes_col, build_keys_for_shape)))


def _add_matching_keys(
    df: DataFrame, rule_keys: DataFrame, cascade_bytes: int
) -> DataFrame:
    """Add a ``fitting`` column with the subset of each row's ``keys`` found in ``rule_keys``."""
    universe = df.select(F.explode("keys").alias("key"))
    df = df.withColumn("fitting", F.array().cast("array<string>"))
    pending = [(1, 0)]
    while pending:
        num_shards, shard_id = pending.pop()

        def is_in_shard(key: Column) -> Column:
            return F.pmod(F.xxhash64(key), F.lit(num_shards)) == shard_id

        shard_filter = is_in_shard(F.col("key"))
        levels = build_cascade(
            rule_keys.filter(shard_filter), universe.filter(shard_filter), cascade_bytes
        )
        if levels is None:
            pending += [
                (2 * num_shards, shard_id),
                (2 * num_shards, shard_id + num_shards),
            ]
            continue
        matched_keys = _filter_keys_by_cascade(F.filter("keys", is_in_shard), levels)
        df = df.withColumn("fitting", F.concat("fitting", matched_keys))
        df = materialize(df) if pending else df
    return df


def _filter_keys_by_cascade(keys: Column, levels: list[Broadcast]) -> Column:
    @F.arrow_udf("array<string>")
    def filter_members(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        is_member = contains(levels, flat_keys.cast(pa.binary()).to_pylist())
        offsets = np.append(0, np.cumsum(key_lists.value_lengths()))
        return pa.ListArray.from_arrays(
            np.append(0, is_member.cumsum())[offsets], flat_keys.filter(is_member)
        )

    return filter_members(keys)
