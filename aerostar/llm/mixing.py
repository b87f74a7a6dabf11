"""Mix sources to target weights by iterative proportional fitting.

Token counts are summed per cell (source, language, topic); cell weights are
then scaled until their totals meet the target share of every source, language
and topic. Documents are sampled with the probabilities that follow. Written
with DataFrame functions only.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.session import materialize

_LOG = logging.getLogger(__name__)
_DIMENSIONS = ("source", "lang", "topic")


def token_count(text: Column) -> Column:
    """Words between ASCII blanks; NULL and empty texts have none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")).cast("long")


def text_form(text: Column) -> Column:
    """A coarse topic from the text's form: table, notice, contact, long or short prose."""
    return (
        F.when(text.contains(" | "), "table").when(text.contains("Licen"), "notice").when(text.contains("@"), "contact")
        .when(F.length(text) >= 4000, "long prose").otherwise("short prose")
    )


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target shares of a dimension's values: their token shares raised to ``power``, so 0 evens out and 1 keeps them."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("_s"))
    return sums.join(F.broadcast(sums.agg(F.sum("_s").alias("_all"))), how="inner").select(dimension, (F.col("_s") / F.col("_all")).alias(f"_{dimension}_share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01, most_rounds: int = 30) -> DataFrame:
    """``cells`` with ``weight``, their share of the mix, raked to every target.

    Rounds end when no value's share is off by more than ``tolerance`` times
    its target. Cells start from their token share, so empty combinations
    stay empty. Targets that contradict each other or the cells cannot all be
    met; then the rounds run out, a warning says by how much the mix is off,
    and ``target_gaps`` tells where.
    """
    for name, shares in targets.items():
        cells = cells.join(shares, name, "left")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = materialize(cells.withColumn("weight", F.col("tokens") / F.lit(total)), "mix-cells")
    for _ in range(most_rounds):
        off = F.lit(0.0)
        for name in targets:
            sums = cells.groupBy(name).agg(F.sum("weight").alias("_sum"))
            factor = F.when(F.col("_sum") > 0, F.coalesce(f"_{name}_share", F.lit(0.0)) / F.col("_sum")).otherwise(0.0)
            cells = cells.join(sums, name).withColumn(f"_{name}_off", F.abs(factor - 1)).withColumn("weight", F.col("weight") * factor).drop("_sum")
            off = F.greatest(off, F.col(f"_{name}_off"))
        cells = materialize(cells.withColumn("_off", off).drop(*(f"_{n}_off" for n in targets)), "mix-round")
        worst = cells.filter("weight > 0").agg(F.max("_off")).first()[0]
        cells = cells.drop("_off")
        if worst is None or worst <= tolerance:
            break
    else:
        _LOG.warning("after %d rounds a share of the mix is still off its target by %.1f %%", most_rounds, 100 * worst)
    return cells.drop(*(f"_{n}_share" for n in targets))


def target_gaps(raked: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """(dimension, value, target, share): the share that every value was to have and the one it has in the mix."""
    gaps = [
        shares.join(raked.groupBy(name).agg(F.sum("weight").alias("share")), name, "left")
        .select(F.lit(name).alias("dimension"), F.col(name).alias("value"), F.col(f"_{name}_share").alias("target"), F.coalesce("share", F.lit(0.0)).alias("share"))
        for name, shares in targets.items()
    ]
    return reduce(DataFrame.union, gaps)


def _scale(cells: DataFrame, budget: float) -> float:
    """The factor on ``weight / tokens`` with which probabilities of at most 1 draw ``budget`` tokens on average."""
    scale = 0.0
    rate = F.col("weight") / F.col("tokens")
    while True:
        full = rate * F.lit(scale) >= 1
        r = cells.filter("weight > 0").agg(F.sum(F.when(full, F.col("tokens"))).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("rest")).first()
        if not r["rest"]:
            return scale or 1.0
        now = (budget - (r["full"] or 0)) / r["rest"]
        if now <= scale * (1 + 1e-9):
            return max(scale, now)
        scale = now


def mix_documents(docs: DataFrame, powers: dict[str, float], share: float = 0.5, keep: tuple[str, ...] = ("doc_id",), topic: Column | None = None) -> DataFrame:
    """The ``keep`` columns of every document, its mixing probability and whether it is drawn.

    ``powers`` sets the target of each dimension (see ``tempered_shares``).
    About ``share`` of all tokens are drawn. Whether a document is drawn
    depends only on its id and text, so reruns agree and repeated rows share
    their fate. NULL sources and languages are values of their own. Texts
    without tokens weigh nothing and are not drawn. ``topic`` is any column of
    ``docs`` or expression on them; by default it is the text's form, which
    unlike its words does not depend on the language, so that topic and
    language targets can both be met.
    """
    text = F.col("text")
    value = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))  # NULL is unlike any text
    topic = text_form(text) if topic is None else topic
    own = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    key = F.xxhash64(*(value(own[d]) for d in _DIMENSIONS))
    counted = docs.select(*(value(own[d]).alias(d) for d in _DIMENSIONS), key.alias("_cell"), token_count(text).alias("tokens"))
    cells = materialize(counted.groupBy("_cell", *_DIMENSIONS).agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "mix-tokens")
    raked = rake(cells, {d: tempered_shares(cells, d, p) for d, p in powers.items()})
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    scale = _scale(raked, budget)
    rates = raked.select(F.col("_cell").alias("_of"), F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * F.lit(scale)).alias("_p"))
    u = (F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / F.lit(1 << 40)).alias("_u")
    filled = F.coalesce(text, F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    columns = [F.struct(*(F.col(c) for c in keep)).alias("_row"), key.alias("_cell"), u, filled.alias("_filled")]
    joined = docs.select(*columns).join(rates, F.col("_cell") == F.col("_of"), "left")
    p = F.when(F.col("_filled"), F.coalesce("_p", F.lit(0.0))).otherwise(0.0)
    return joined.select("_row", p.alias("_probability"), (F.col("_u") < p).alias("_drawn"))


def sample_mix(docs: DataFrame, powers: dict[str, float], share: float = 0.5) -> DataFrame:
    """The drawn documents with all their columns."""
    return mix_documents(docs, powers, share, tuple(docs.columns)).filter("_drawn").select("_row.*")
