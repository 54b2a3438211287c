"""Analyses of the candidate-by-industry totals: shares, concentration, rankings,
cycle-over-cycle change, the wide matrix, principal components and similarity.

The totals have one row per (Cycle, candidate, industry), bounded by candidates
times taxonomy codes, so these reports shuffle small data. Where a wide matrix
is needed, its columns are the distinct industries, bounded by the taxonomy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundtrace.functions.columns import safe_ratio
from fundtrace.session import materialize


def candidate_industry_shares(totals: DataFrame) -> DataFrame:
    w = Window.partitionBy("Cycle", "CID")
    t = totals.withColumn("_total", F.sum("amount").over(w))
    return t.select(
        "Cycle", "CID", "industry", "amount",
        F.when(F.col("_total") != 0, F.col("amount") / F.col("_total")).alias("share"),
    )


def industry_concentration(totals: DataFrame) -> DataFrame:
    """Herfindahl index over the industries that gave a candidate net positive money."""
    pos = totals.where(F.col("amount") > 0)
    w = Window.partitionBy("Cycle", "CID")
    s = pos.withColumn("_p", F.col("amount") / F.sum("amount").over(w))
    return s.groupBy("Cycle", "CID").agg(
        F.count(F.lit(1)).alias("n_industries"),
        F.sum(F.col("_p") * F.col("_p")).alias("hhi"),
        F.max("_p").alias("top_share"),
    )


def top_k(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_industries_per_candidate(totals: DataFrame, k: int = 5) -> DataFrame:
    r = top_k(totals, ["Cycle", "CID"], [F.col("amount").desc(), F.col("industry").asc()], k)
    return r.select("Cycle", "CID", "rank", "industry", "amount")


def top_candidates_per_industry(totals: DataFrame, k: int = 10) -> DataFrame:
    r = top_k(totals, ["Cycle", "industry"], [F.col("amount").desc(), F.col("CID").asc()], k)
    return r.select("Cycle", "industry", "rank", "CID", "amount")


def industry_totals_by_cycle(totals: DataFrame) -> DataFrame:
    """Money per industry and cycle, with the change from two years before."""
    cur = totals.groupBy("Cycle", "industry").agg(
        F.sum("amount").alias("total"), F.count_distinct("CID").alias("n_candidates")
    )
    prev = cur.select(
        (F.col("Cycle") + 2).alias("_p_cycle"), F.col("industry").alias("_p_ind"), F.col("total").alias("prev_total")
    )
    j = cur.join(prev, (cur["Cycle"] == prev["_p_cycle"]) & (cur["industry"] == prev["_p_ind"]), "left")
    return j.select(
        "Cycle", "industry", "total", "n_candidates", "prev_total",
        (F.col("total") - F.col("prev_total")).alias("change"),
    )


def industry_columns(totals: DataFrame) -> list[str]:
    """The distinct industries, in binary order. Bounded by the taxonomy, so collecting them is safe."""
    return [r[0] for r in totals.select("industry").distinct().orderBy("industry").collect()]


def dense_rows(totals: DataFrame, row_keys: list[str], industries: list[str]) -> DataFrame:
    """One row per ``row_keys`` with ``_x``, its amounts as an array in ``industries`` order, absent cells 0.

    Each row's cells are gathered into one map (bounded by the number of
    industries) and read out in order, so the plan holds one array expression
    however many industries there are.
    """
    index = F.create_map(*[x for i, code in enumerate(industries) for x in (F.lit(code), F.lit(i))])
    cells = (
        totals.withColumn("_col", index[F.col("industry")])
        .where(F.col("_col").isNotNull())
        .groupBy(*row_keys, "_col").agg(F.sum("amount").cast("double").alias("_v"))
    )
    rows = cells.groupBy(*row_keys).agg(F.map_from_entries(F.collect_list(F.struct("_col", "_v"))).alias("_cells"))
    x = F.transform(
        F.sequence(F.lit(0), F.lit(len(industries) - 1)),
        lambda i: F.coalesce(F.try_element_at("_cells", i), F.lit(0.0)),
    )
    return rows.select(*row_keys, x.alias("_x"))


def pivot_industries(totals: DataFrame, row_keys: list[str], industries: list[str] | None = None) -> DataFrame:
    """A wide, zero-filled matrix: one row per ``row_keys``, one column per industry.

    Codes that differ only in case (``b2000`` and ``B2000``) are distinct columns.
    Since column names ignore case, the second such code is named ``b2000#2``, the
    third ``...#3``.
    """
    if industries is None:
        # Read twice (the column list, then the cells); keep the bounded totals.
        totals = materialize(totals, "totals")
        industries = industry_columns(totals)
    dense = dense_rows(totals, row_keys, industries)
    wide = dense.select(*row_keys, *[F.col("_x")[i].alias(f"c{i}") for i in range(len(industries))])
    return wide.toDF(*row_keys, *distinct_names(industries, row_keys))


def distinct_names(codes: list[str], taken: list[str]) -> list[str]:
    """The codes as column names that differ even without regard to case."""
    used = {x.lower() for x in (*codes, *taken)}
    seen, out = {x.lower() for x in taken}, []
    for code in codes:
        name, n = code, 1
        while name.lower() in seen or (n > 1 and name.lower() in used):
            n += 1
            name = f"{code}#{n}"
        seen.add(name.lower())
        out.append(name)
    return out


def industry_pca(totals_one_cycle: DataFrame, k: int = 3) -> DataFrame:
    """Each candidate's coordinates on the ``k`` main axes of industry support.

    Rows are candidates, columns industries (absent cells 0), held as one dense
    array per candidate. Column means come from one ``Summarizer`` pass, the
    covariance and its eigenvectors from ``pyspark.ml.feature.PCA`` (a
    distributed Gram-matrix aggregation; the eigenproblem is industries by
    industries, bounded by the taxonomy). Each component is signed so its
    largest-magnitude entry is positive, and the centred rows are projected
    with array expressions on the executors.
    """
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    totals_one_cycle = materialize(totals_one_cycle, "totals")
    industries = industry_columns(totals_one_cycle)
    dense = dense_rows(totals_one_cycle, ["CID"], industries) if industries else None
    n = 0 if dense is None else dense.count()
    if n < k + 1:
        cids = totals_one_cycle.select("CID").distinct()
        return cids.select("CID", *[F.lit(None).cast("double").alias(f"pc{j + 1}") for j in range(k)])
    dense = materialize(dense, "dense_rows")
    means = dense.select(Summarizer.mean(array_to_vector("_x")).alias("m")).first()["m"].toArray()
    mean_arr = F.array(*[F.lit(float(v)) for v in means])
    centred = F.zip_with(F.col("_x"), mean_arr, lambda a, b: a - b)
    vec = dense.select(array_to_vector(centred).alias("features"))
    kk = min(k, len(industries))
    pc = PCA(k=kk, inputCol="features", outputCol="pcs").fit(vec).pc.toArray()
    cols = []
    for j in range(k):
        if j >= kk:
            cols.append(F.lit(None).cast("double").alias(f"pc{j + 1}"))
            continue
        comp = pc[:, j]
        sign = 1.0 if comp[abs(comp).argmax()] >= 0 else -1.0
        weights = F.array(*[F.lit(float(sign * w)) for w in comp])
        dot = F.aggregate(F.zip_with(centred, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        cols.append(dot.alias(f"pc{j + 1}"))
    return dense.select("CID", *cols)


def cosine_neighbours(totals_one_cycle: DataFrame, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """For each candidate, the ``k`` most similar others by cosine of industry totals.

    Exact, without materialising all pairs: unit vectors are grouped into blocks,
    each block pair is scored as one dense matrix product in a pandas task, and
    only each row's best ``k`` per block pair leave the task; a final window keeps
    the best ``k`` overall. Work is quadratic in candidates, as exact similarity
    search is, but memory per task is bounded by ``block_rows`` squared.
    """
    import numpy as np
    import pandas as pd

    # Read three times below (industry list, candidate count, scoring); one cycle's
    # totals are bounded by candidates times industries, so keep them.
    totals_one_cycle = materialize(totals_one_cycle, "totals")
    industries = industry_columns(totals_one_cycle)
    norms = totals_one_cycle.groupBy("CID").agg(F.sqrt(F.sum(F.col("amount") * F.col("amount"))).alias("_norm"))
    nz = norms.where(F.col("_norm") > 0)
    n = nz.count()
    if n < 2:
        return totals_one_cycle.sparkSession.createDataFrame(
            [], "CID string, rank int, other_CID string, cosine double")
    n_blocks = max(1, -(-n // block_rows))
    dim = len(industries)
    index = F.create_map(*[x for i, code in enumerate(industries) for x in (F.lit(code), F.lit(i))])
    # Plain arrays of numbers reach the tasks as NumPy arrays; a list of (industry, amount)
    # would become one Python object per cell.
    vec = (
        totals_one_cycle.join(nz, "CID").withColumn("_col", index[F.col("industry")])
        .groupBy("CID").agg(F.collect_list(F.struct("_col", "amount")).alias("_cells"))
        .select("CID", F.col("_cells._col").alias("_cols"), F.col("_cells.amount").alias("_amounts"))
        .withColumn("_block", F.pmod(F.xxhash64("CID"), F.lit(n_blocks)))
    )
    # Each candidate goes to every block pair (a, b) with a <= b that contains its block.
    blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    rep = vec.withColumn("_other", F.explode(blocks)).select(
        "CID", "_cols", "_amounts",
        F.least("_block", "_other").alias("_a"), F.greatest("_block", "_other").alias("_b"),
        F.col("_block").alias("_own"),
    )

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = int(pdf["_a"].iloc[0]), int(pdf["_b"].iloc[0])
        mats = []
        for blk in ((a,) if a == b else (a, b)):
            part = pdf[pdf["_own"] == blk].sort_values("CID")
            m = np.zeros((len(part), dim))
            for r, (cols, amounts) in enumerate(zip(part["_cols"], part["_amounts"])):
                np.add.at(m[r], cols, amounts)
            m /= np.linalg.norm(m, axis=1, keepdims=True)
            mats.append((part["CID"].to_numpy(), m))
        out = []
        pairs = [(mats[0], mats[0])] if a == b else [(mats[0], mats[1]), (mats[1], mats[0])]
        for (ids_l, ml), (ids_r, mr) in pairs:
            if len(ids_l) == 0 or len(ids_r) == 0:
                continue
            sims = ml @ mr.T
            if a == b:
                np.fill_diagonal(sims, -np.inf)
            # Right-hand ids are sorted, so a stable sort on -cosine breaks ties by id.
            order = np.argsort(-sims, axis=1, kind="stable")[:, :k]
            for r in range(len(ids_l)):
                for c in order[r]:
                    if np.isfinite(sims[r, c]):
                        out.append((ids_l[r], ids_r[c], float(sims[r, c])))
        return pd.DataFrame(out, columns=["CID", "other_CID", "cosine"])

    scored = rep.groupBy("_a", "_b").applyInPandas(score, "CID string, other_CID string, cosine double")
    r = top_k(scored, ["CID"], [F.col("cosine").desc(), F.col("other_CID").asc()], k)
    return r.select("CID", "rank", "other_CID", "cosine")


def sector_totals_by_cycle(totals: DataFrame, catcodes_first: DataFrame) -> DataFrame:
    """Candidate money per (Cycle, Sector), through the taxonomy's first row for each code.

    Codes outside the taxonomy (a missing code written ``NAN``, codes in lower
    case) fall in the null sector, so the sectors add up to the whole total.
    """
    sectors = catcodes_first.select(F.col("Catcode").alias("industry"), "Sector")
    j = totals.join(sectors, "industry", "left")
    return j.groupBy("Cycle", "Sector").agg(
        F.sum("amount").alias("amount"),
        F.count_distinct("CID").alias("n_candidates"),
        F.count_distinct("industry").alias("n_industries"),
    )


OFFICES = {"H": "House", "S": "Senate", "P": "President"}


def office_industry_totals(totals: DataFrame, cands_first: DataFrame) -> DataFrame:
    """Candidate money per (Cycle, office, industry); the office is the first letter of FECCandID.

    Candidates without a candidate row in the cycle, or with another letter, form
    the null office.
    """
    office_map = F.create_map(*[x for k, v in OFFICES.items() for x in (F.lit(k), F.lit(v))])
    office = F.try_element_at(office_map, F.substring("FECCandID", 1, 1))
    c = cands_first.select("Cycle", "CID", office.alias("office"))
    j = totals.join(c, ["Cycle", "CID"], "left")
    return j.groupBy("Cycle", "office", "industry").agg(
        F.sum("amount").alias("amount"), F.count_distinct("CID").alias("n_candidates")
    )
