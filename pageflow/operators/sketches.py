"""Approximate and resampling statistics computed in one pass with bounded state.

- distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
  both built into Spark and merged after a partial aggregate;
- heavy hitters use weighted Misra-Gries summaries (Agarwal et al., "Mergeable
  Summaries", PODS 2012), one per task, whose sum underestimates a key's total
  by at most H / (k + 1), where H is the total weight;
- the bootstrap uses Poisson(1) resampling weights (Hanley and MacGibbon, 2006),
  so each task adds up its own rows for every replicate and no resample is
  materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions.keyed import keyed_fraction_test


def approx_distinct(df: DataFrame, keys: list[str], value: str, rsd: float = 0.01, name: str = "estimate") -> DataFrame:
    """Estimated distinct ``value`` count per group with relative standard deviation ``rsd``, plus exact rows."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(name), F.count(F.lit(1)).alias("rows")
    )


def approx_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Per group, values whose rank is within n / ``accuracy`` of each requested quantile.

    Each returned value occurs in the group. Rows with a NULL ``value`` are not counted.
    """
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(*keys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _misra_gries(keys: list[str], weight: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            w = pdf[weight].astype("float64")
            total += float(w.sum())
            batch = w.groupby([pdf[k] for k in keys], dropna=False, sort=False).sum()
            summary = summary.add(batch, fill_value=0.0) if len(summary) else batch
            if len(summary) > capacity:
                # Merge step: subtract the (capacity+1)-th largest count and keep positives.
                cut = np.partition(summary.to_numpy(), len(summary) - capacity - 1)[len(summary) - capacity - 1]
                summary = summary - cut
                summary = summary[summary > 0]
        if len(summary):
            out = summary.reset_index()
            out.columns = [*keys, "weight"]
            yield out.assign(is_total=False)
        yield pd.DataFrame([{**dict.fromkeys(keys), "weight": total, "is_total": True}])

    return run


def heavy_hitters(
    df: DataFrame,
    keys: list[str],
    weight: str,
    capacity: int = 2000,
    threshold: float = 0.0075,
    limit: int = 50,
) -> DataFrame:
    """Keys whose estimated share of total ``weight`` is at least ``threshold``, in one pass.

    Each task keeps a Misra-Gries summary of at most ``capacity`` keys. The
    summed estimates are below the true totals by at most H / (capacity + 1).
    Returns at most ``limit`` keys, ranked by estimate then keys, with columns
    ``*keys, estimate, rank``.
    """
    schema_keys = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in keys)
    summaries = df.select(*keys, F.col(weight).cast("double").alias(weight)).mapInPandas(
        _misra_gries(keys, weight, capacity), f"{schema_keys}, weight double, is_total boolean"
    )
    merged = summaries.groupBy("is_total", *keys).agg(F.sum("weight").alias("weight"))
    # At most ``limit`` candidates survive the per-partition top-k, so the final
    # step gathers a bounded list: the candidates and the one total row.
    top = merged.filter(~F.col("is_total")).orderBy(F.desc("weight"), *[F.asc(k) for k in keys]).limit(limit)
    entry = F.struct((-F.round("weight")).cast("bigint").alias("neg"), *[F.col(k) for k in keys])
    both = top.select(F.lit(False).alias("is_total"), "weight", entry.alias("c")).unionByName(
        merged.filter("is_total").select("is_total", "weight", F.lit(None).cast(entry_type(df, keys)).alias("c"))
    )
    one = both.agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_total"), F.col("c")))).alias("cands"),
        F.max(F.when(F.col("is_total"), F.col("weight"))).alias("_total"),
    )
    kept = one.select(
        F.posexplode(F.filter("cands", lambda c: -c["neg"] >= F.col("_total") * threshold)).alias("pos", "c")
    )
    return kept.select(
        *[F.col("c")[k].alias(k) for k in keys],
        (-F.col("c.neg")).alias("estimate"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def entry_type(df: DataFrame, keys: list[str]) -> str:
    """DDL of the (neg BIGINT, keys...) struct used to rank heavy-hitter candidates."""
    types = dict(df.dtypes)
    return "struct<neg:bigint," + ",".join(f"`{k}`:{types[k]}" for k in keys) + ">"


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose ``key`` passes a seeded hash test; equal keys are all in or all out."""
    return df.filter(keyed_fraction_test(key, fraction, seed))


# Rows drawn at a time: the weight block is this many rows by the replicate count.
_BOOTSTRAP_CHUNK = 1024


def _poisson_sums(keys: list[str], value: str, replicates: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        rng = np.random.default_rng([seed, part])
        sums: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[value].to_numpy(dtype="float64")
            codes, uniques = pd.factorize(pd.MultiIndex.from_frame(pdf[keys]) if len(keys) > 1 else pdf[keys[0]],
                                          use_na_sentinel=False)
            sw = np.zeros((len(uniques), replicates))
            swx = np.zeros((len(uniques), replicates))
            for start in range(0, len(pdf), _BOOTSTRAP_CHUNK):
                c = codes[start:start + _BOOTSTRAP_CHUNK]
                w = rng.poisson(1.0, size=(len(c), replicates)).astype("float64")
                # Sum the weight rows of each group with one sorted reduceat.
                order = np.argsort(c, kind="stable")
                sorted_codes = c[order]
                starts = np.flatnonzero(np.r_[True, sorted_codes[1:] != sorted_codes[:-1]])
                groups = sorted_codes[starts]
                w_sorted = w[order]
                sw[groups] += np.add.reduceat(w_sorted, starts, axis=0)
                swx[groups] += np.add.reduceat(w_sorted * x[start:start + _BOOTSTRAP_CHUNK][order, None], starts, axis=0)
            for g in range(len(uniques)):
                key = uniques[g] if len(keys) > 1 else (uniques[g],)
                key = tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in key)
                if key in sums:
                    sums[key][0] += sw[g]
                    sums[key][1] += swx[g]
                else:
                    sums[key] = [sw[g].copy(), swx[g].copy()]
        if not sums:
            return
        groups = list(sums)
        reps = np.arange(replicates, dtype="int32")
        out = {k: np.repeat(np.array([g[i] for g in groups], dtype=object), replicates) for i, k in enumerate(keys)}
        out["replicate"] = np.tile(reps, len(groups))
        out["sw"] = np.concatenate([sums[g][0] for g in groups])
        out["swx"] = np.concatenate([sums[g][1] for g in groups])
        yield pd.DataFrame(out)

    return run


def bootstrap_mean_intervals(
    df: DataFrame, keys: list[str], value: str, replicates: int = 1000, level: float = 0.95, seed: int = 1
) -> DataFrame:
    """Percentile bootstrap intervals of the mean of ``value`` per group.

    Each row enters every replicate with a Poisson(1) weight, drawn per task
    from a generator seeded by (seed, partition), so a retried task repeats its
    draws. Tasks emit one (sum of weights, weighted sum) pair per group and
    replicate; the shuffle carries groups × replicates rows per task, not rows.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias(value))
    key_schema = ", ".join(f"`{k}` {dict(df.dtypes)[k]}" for k in keys)
    partial = rows.mapInPandas(
        _poisson_sums(keys, value, replicates, seed),
        f"{key_schema}, replicate int, sw double, swx double",
    )
    reps = partial.groupBy(*keys, "replicate").agg(F.sum("sw").alias("sw"), F.sum("swx").alias("swx"))
    means = reps.filter(F.col("sw") > 0).select(*keys, (F.col("swx") / F.col("sw")).alias("m"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    intervals = means.groupBy(*keys).agg(
        F.percentile("m", F.array(F.lit(lo), F.lit(hi))).alias("_ci"), F.count(F.lit(1)).alias("replicates")
    )
    point = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    # Both sides hold one row per group; NULL is a group of its own.
    cond = [point[k].eqNullSafe(intervals[k]) for k in keys]
    return point.join(intervals, cond, "left").select(
        *[point[k] for k in keys],
        "n",
        "mean",
        F.col("_ci")[0].alias("ci_low"),
        F.col("_ci")[1].alias("ci_high"),
        "replicates",
    )
