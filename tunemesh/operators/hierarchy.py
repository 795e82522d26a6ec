"""Resolve ancestors in a parent-child hierarchy of any depth, handling missing parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tunemesh.operators.joins import skew_aware_join
from tunemesh.workspace import is_broadcastable, materialize_with_metrics

# A broadcast join is far cheaper than an extra iteration, so small tables take several hops per iteration.
SMALL_TABLE_HOPS = 7


def resolve_ancestors(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return `key`, `chain` (the node, then its distinct ancestors, nearest first) and `status` (ok, orphan or cycle).

    Uses pointer jumping: each iteration extends a chain with that of its next ancestor, so the number of iterations is
    logarithmic in the depth.
    """
    chains = nodes.selectExpr(
        f"{key} AS node",
        f"array({key}) AS chain",
        f"{parent_key} AS above",
        "'ok' AS status",
    )
    while True:
        ancestors = chains.selectExpr(
            "node AS above", "struct(chain, above, status) AS upper"
        )
        for _ in range(SMALL_TABLE_HOPS if is_broadcastable(chains) else 1):
            chains = skew_aware_join(chains, ancestors, ["above"], "left").selectExpr(
                "node",
                "concat(chain, coalesce(upper.chain, array())) AS chain",
                "upper.above",
                "if(above IS NULL, status, coalesce(upper.status, 'orphan')) AS status",
            )
        has_cycle = "array_contains(chain, above)"
        cycle_checked = chains.selectExpr(
            "node",
            "array_distinct(chain) AS chain",
            f"if({has_cycle}, NULL, above) AS above",
            f"if({has_cycle}, 'cycle', status) AS status",
        )
        chains, metrics = materialize_with_metrics(
            cycle_checked, unfinished=count("above")
        )
        if not metrics["unfinished"]:
            return chains.selectExpr(f"node AS {key}", "chain", "status")
