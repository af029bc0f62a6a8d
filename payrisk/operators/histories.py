"""What came before: running sums and last values of each key's earlier rows, for keys of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_ROWS = 1 << 20


def with_earlier(df: DataFrame, key: str, sums: list[str], lasts: list[str], step: str = "step", seq: str = "seq",
                 piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``df`` with ``earlier_<column>``: over the earlier rows of the same ``key``, the sum of each column of ``sums``
    (0 without one) and the last value of each of ``lasts`` that is not null.

    Rows are ordered by ``step``, then ``seq``, an integer that no two rows share; neither may be null. A key with more
    than ``piece_rows`` rows is cut into pieces of one step and ``piece_rows`` positions. Each piece is one window, and
    what earlier pieces add is carried over a table of one row per piece. Only busy keys are broadcast, at most one for
    every ``piece_rows`` rows of the table.
    """
    busy = df.groupBy(key).count().where(F.col("count") > piece_rows).select(key, F.lit(True).alias("_busy"))
    cut = df.join(F.broadcast(busy), key, "left").withColumns({
        "_step": F.when(F.col("_busy"), F.col(step)), "_part": F.when(F.col("_busy"), F.floor(F.col(seq) / piece_rows))})
    piece = [key, "_step", "_part"]
    within = Window.partitionBy(*piece).orderBy(step, seq).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_step", "_part").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(step, seq)
    carried = cut.where("_busy").groupBy(*piece).agg(
        *[F.sum(c).alias(f"_{c}_sum") for c in sums],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{c}_last") for c in lasts]).select(
        *piece, *[F.sum(f"_{c}_sum").over(before).alias(f"_{c}_sum") for c in sums],
        *[F.last(f"_{c}_last", ignorenulls=True).over(before).alias(f"_{c}_last") for c in lasts])

    def total(c: str) -> Column:
        return F.coalesce(f"earlier_{c}", F.lit(0)) + F.coalesce(f"_{c}_sum", F.lit(0))

    own = cut.select(*piece, *[c for c in df.columns if c != key],
                     *[F.sum(c).over(within).alias(f"earlier_{c}") for c in sums],
                     *[F.last(c, ignorenulls=True).over(within).alias(f"earlier_{c}") for c in lasts])
    return own.join(carried, piece, "left").select(
        *df.columns, *[total(c).alias(f"earlier_{c}") for c in sums],
        *[F.coalesce(f"earlier_{c}", f"_{c}_last").alias(f"earlier_{c}") for c in lasts])


def receiver_history(payments: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``seq``, ``time_delta`` and ``volume_ratio`` of every payment with a step and a receiver.

    ``time_delta``: steps since the receiver's previous payment, null for its first. ``volume_ratio``: amount over the
    mean amount of all its earlier payments; null without an amount, an earlier amount, or with a mean of 0.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    rows = payments.where("step IS NOT NULL AND nameDest IS NOT NULL").select(
        "nameDest", "step", "seq", amount.alias("amount"), amount.isNotNull().cast("long").alias("amounts"))
    earlier = with_earlier(rows, "nameDest", ["amount", "amounts"], ["step"], piece_rows=piece_rows)
    mean = F.try_divide("earlier_amount", "earlier_amounts")
    return earlier.select("seq", (F.col("step") - F.col("earlier_step")).cast("int").alias("time_delta"),
                          F.when(mean != 0, F.col("amount") / mean).alias("volume_ratio"))


def cash_out_after_transfer(payments: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row per account that receives transfers: what came in, and what it then cashed out, how soon.

    Transfers to an account and cash-outs by it are put into one order; the smallest gap before a cash-out is that to the
    last transfer before it, so no transfer is paired with every later cash-out.
    """
    def events(kind: str, account: str, arrives: bool) -> DataFrame:
        return payments.where((F.col("type") == kind) & F.col("step").isNotNull() & F.col(account).isNotNull()).select(
            F.col(account).alias("account"), "step", "seq", F.when(~F.isnan("amount"), F.col("amount")).alias("amount"),
            F.lit(arrives).alias("arrives"), F.when(F.lit(arrives), F.col("step")).alias("transfer_step"),
            (F.lit(arrives) & (F.col("isFraud") == 1)).alias("fraud"))

    both = events("TRANSFER", "nameDest", True).unionByName(events("CASH_OUT", "nameOrig", False))
    known = with_earlier(both, "account", [], ["transfer_step"], piece_rows=piece_rows)
    arrives, leaves = F.col("arrives"), ~F.col("arrives") & F.col("earlier_transfer_step").isNotNull()

    def summed(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0.0))

    return known.groupBy("account").agg(
        F.count_if(arrives).alias("transfers"), summed(arrives).alias("received"), F.count_if("fraud").alias("fraud_transfers"),
        F.count_if(leaves).alias("cash_outs"), summed(leaves).alias("cashed_out"),
        F.min(F.when(leaves, F.col("step") - F.col("earlier_transfer_step"))).cast("int").alias("shortest_gap")).where("transfers > 0")
