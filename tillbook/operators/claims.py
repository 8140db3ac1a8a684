"""Determine in parallel which requests would succeed if processed sequentially.

A request *takes* (acquires) some keys and may *need* (depend on) others. It succeeds if no earlier
successful request acquired a key that it takes, and earlier successful requests acquired every key
that it needs. A failed request acquires nothing, so its keys remain available. One result can
therefore depend on a long chain of earlier results.

Only contended keys matter, and there are usually few. While their claims exceed the per-task limit,
parallel sweeps resolve every request that is not waiting on an unresolved one, along with the
requests those results block. Sweeps converge slowly on long dependency chains, so chains and the
final remainder are replayed sequentially in size-checked groups. If a chain is too long for one
group, its earliest requests are resolved separately, doubling the prefix size each time, so the
full chain is scanned only a logarithmic number of times.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, lit, when

from tillbook.operators.aggregates import count_by
from tillbook.operators.components import connected_components
from tillbook.operators.joins import flag_matches, lookup_join
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import union_all
from tillbook.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_result,
)

TAKES = "takes"
NEEDS = "needs"

_KEY = ["key_space", "key"]

# Maximum number of claims replayed in a single group.
CLAIMS_PER_TASK = 200_000


def failed_requests(
    claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK
) -> DataFrame:
    """Return the ``request`` ID of each failed request. Materialize the result before reusing it.

    ``claims`` has one row per request and key, with no nulls: ``request`` (a bigint; lower is
    earlier), ``key_space``, ``key``, and a ``role`` of :data:`TAKES` or :data:`NEEDS`.
    """
    failed_dfs = []
    stalled = False
    prefix_size = claims_per_task
    claims, claim_count = materialize_counted(_find_contended_claims(claims))
    while claim_count > claims_per_task:
        if stalled:
            prefix_size = max(min(prefix_size, claim_count // 2), claims_per_task)
            small_components, prefix = _split_independent_claims(
                claims, claims_per_task, prefix_size
            )
            results = materialize(
                _replay_requests(small_components).union(
                    _resolve_claims(prefix, claims_per_task)
                )
            )
            prefix_size *= 2
        else:
            results = materialize(_sweep(claims))
        newly_failed, pending_claims = _propagate_results(claims, results)
        failed_dfs.append(newly_failed)
        previous_count = claim_count
        claims, claim_count = materialize_counted(
            _find_contended_claims(pending_claims)
        )
        # A replay is always followed by a sweep, which resolves at least the earliest request.
        stalled = not stalled and claim_count > previous_count / 2
    results = _replay_requests(claims.withColumn("component", lit(0)))
    return union_all([*failed_dfs, _get_failed_requests(results)])


def _find_contended_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys that are needed or claimed more than once, adding ``first_taker``."""
    role = col("role")
    key_stats = claims.groupBy(_KEY).agg(
        F.min(when(role == TAKES, col("request"))).alias("first_taker"),
        ((count("*") > 1) | bool_or(role == NEEDS)).alias("disputed"),
    )
    return lookup_join(claims, key_stats.where("disputed").drop("disputed"), _KEY)


def _sweep(claims: DataFrame) -> DataFrame:
    """Resolve requests that are first to take all their keys or have an unsatisfiable dependency."""
    request = col("request")
    first_taker = col("first_taker")
    needs = col("role") == NEEDS
    results = claims.groupBy(request).agg(
        bool_and(~needs & (first_taker == request)).alias("succeeded"),
        bool_or(needs & (first_taker.isNull() | (first_taker > request))).alias(
            "hopeless"
        ),
    )
    return results.where(col("succeeded") | col("hopeless")).drop("hopeless")


def _get_failed_requests(results: DataFrame) -> DataFrame:
    return results.where(~col("succeeded")).select("request")


def _propagate_results(
    claims: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply ``results`` and return the failed or blocked requests and the pending claims."""
    takes = col("role") == TAKES
    holder = col("holder")
    granted_claims = claims.where(takes).join(
        results.where("succeeded"), "request", "semi"
    )
    holders = granted_claims.select(*_KEY, col("request").alias("holder"))
    unresolved = materialize(
        claims.join(results, "request", "anti").join(holders, _KEY, "left")
    )

    blocked_claims = unresolved.where(
        holder.isNotNull() & (takes | (holder > col("request")))
    )
    blocked_requests = blocked_claims.select("request").distinct()
    pending = lookup_join(
        unresolved.where(holder.isNull()), blocked_requests, ["request"], "anti"
    )
    return _get_failed_requests(results).union(blocked_requests), pending.select(
        "request", *_KEY, "role"
    )


def _split_independent_claims(
    claims: DataFrame, max_size: int, prefix_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return claims in components of at most ``max_size``, and up to ``prefix_size`` of the rest.

    The prefix holds the earliest requests, so both sets can be resolved independently: requests
    not connected through shared keys cannot affect each other, and later requests cannot affect
    earlier ones. The later requests remain pending for the next sweep.
    """
    edges = claims.select("request", "first_taker").dropna()
    labels = connected_components(edges).withColumnRenamed("node", "request")
    labelled = claims.join(labels, "request", "left").withColumn(
        "component", coalesce("component", "request")
    )
    with_sizes = materialize(
        lookup_join(labelled, count_by(labelled, ["component"], "size"), ["component"])
    )

    oversized = with_row_number(
        with_sizes.where(col("size") > max_size), ["request", *_KEY], "place"
    )
    cutoff_request = (
        oversized.where(col("place") > prefix_size).select(F.min("request")).scalar()
    )
    prefix = oversized.where(coalesce(col("request") < cutoff_request, lit(True)))
    return with_sizes.where(col("size") <= max_size), prefix.select(
        "request", *_KEY, "role"
    )


def _resolve_claims(claims: DataFrame, claims_per_task: int) -> DataFrame:
    """Return the result of every request in a set of claims with no outside dependencies."""
    claims = materialize(claims)
    spark = claims.sparkSession
    failed = materialize_result(spark, lambda: failed_requests(claims, claims_per_task))
    flagged = flag_matches(
        claims.select("request").distinct(), failed, ["request"], "failed"
    )
    return flagged.select("request", (~col("failed")).alias("succeeded"))


def _replay_requests(claims: DataFrame) -> DataFrame:
    """Process the requests in each ``component`` sequentially and return their results."""

    def replay_component(group: pa.Table) -> pa.Table:
        acquired_keys, requests, outcomes = set(), [], []
        rows = group.sort_by("request").to_pylist()
        for request, request_claims in itertools.groupby(
            rows, key=lambda row: row["request"]
        ):
            keys = {TAKES: set(), NEEDS: set()}
            for row in request_claims:
                keys[row["role"]].add((row["key_space"], row["key"]))
            succeeded = acquired_keys.isdisjoint(
                keys[TAKES]
            ) and acquired_keys.issuperset(keys[NEEDS])
            if succeeded:
                acquired_keys.update(keys[TAKES])
            requests.append(request)
            outcomes.append(succeeded)
        return pa.table({"request": requests, "succeeded": outcomes})

    groups = claims.select("component", "request", *_KEY, "role").groupBy("component")
    return groups.applyInArrow(replay_component, "request bigint, succeeded boolean")
