"""Mix documents so that sources, languages and topics reach target shares of the tokens.

Documents are summed into cells by source, language and topic.  Iterative
proportional fitting rakes the cells' token weights to one set of marginal
shares after the other until all hold at once.  A document's expected number
of copies is its cell's weight over the cell's tokens; a draw by a hash of the
id turns it into a whole number.  Everything is Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import stored
from tillroll.session import run_folder

DIMENSIONS = ("source", "lang", "topic")
#: Shares are raised to this power and rescaled: below 1, small groups gain.
TEMPER = 0.7
BUDGET = 0.5
TOLERANCE = 1e-4
MAX_ROUNDS = 50


def topic_of(text: str) -> Column:
    """A coarse topic from marks that a text contains; the first that applies."""
    has = F.col(text).contains
    return (F.when(has("icense") | has("opyright"), "legal").when(has("@") | has("http"), "contacts")
            .when(has("$$$") | has("%%%") | has("***"), "symbols").otherwise("prose"))


def tempered_shares(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """Target shares ``(dimension, target)``: the present ones, drawn towards each other."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("mass"))
    total = sums.agg(F.sum("mass")).first()[0] or 1.0
    return sums.select(dimension, (F.col("mass") / total).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells with a ``weight`` whose sums over each dimension are the target shares.

    ``targets`` has a table ``(dimension, target)`` for each dimension; values
    without a target get none of the weight.  If the targets contradict each
    other, as when a source that should be small holds all of a language that
    should be large, the last dimension's shares hold after ``MAX_ROUNDS`` and the others as
    nearly as the cells allow.
    """
    folder = run_folder(cells.sparkSession, "raking")
    for dimension, shares in targets.items():
        cells = cells.join(shares.withColumnRenamed("target", f"{dimension}_target"), dimension, "left") \
            .fillna(0.0, [f"{dimension}_target"])
    cells = stored(cells.withColumn("weight", F.col("tokens").cast("double")), f"{folder}/0")
    for turn in range(1, MAX_ROUNDS + 1):
        gaps = []
        for dimension in targets:
            present = F.sum("weight").over(Window.partitionBy(dimension))
            cells = (cells.withColumn("present", present)
                     .withColumn(f"{dimension}_gap", F.abs(F.col("present") - F.col(f"{dimension}_target")))
                     .withColumn("weight", F.when(F.col("present") > 0, F.col("weight") * F.col(f"{dimension}_target")
                                                  / F.col("present")).otherwise(0.0)).drop("present"))
            gaps.append(f"{dimension}_gap")
        cells = stored(cells, f"{folder}/{turn}")
        widest = cells.agg(F.max(F.greatest(*gaps))).first()[0]
        cells = cells.drop(*gaps)
        if widest is None or widest <= TOLERANCE:
            break
    return cells


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", budget: float = BUDGET,
                  targets: dict[str, DataFrame] | None = None, seed: int = 17) -> DataFrame:
    """Add ``n_tokens``, ``topic``, ``expected_copies`` and ``copies`` to every document.

    The copies of all documents hold ``budget`` times the corpus's tokens
    (words separated by spaces) in expectation, shared out as the targets say;
    without targets the present shares are tempered.  Null values of a
    dimension form a group of their own, written as an empty string in targets.  Texts without
    a word weigh nothing and get no copy.  Repeated rows are drawn alike.
    """
    words = F.size(F.filter(F.split(text_col, "[ \n]"), lambda w: w != ""))
    keys = [f"_{d}" for d in DIMENSIONS]
    marked = (docs.withColumn("topic", topic_of(text_col))
              .withColumn("n_tokens", F.when(F.col(text_col).isNull(), 0).otherwise(words).cast("long"))
              .withColumns({f"_{d}": F.coalesce(F.col(d).cast("string"), F.lit("")) for d in ("source", "lang")})
              .withColumn("_topic", F.coalesce("topic", F.lit(""))))
    cells = stored(marked.groupBy(*[F.col(k).alias(k[1:]) for k in keys]).agg(F.sum("n_tokens").alias("tokens"))
                   .where("tokens > 0"), f"{run_folder(docs.sparkSession, 'cells')}/cells")
    weighed = rake(cells, targets or {d: tempered_shares(cells, d) for d in DIMENSIONS})
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = weighed.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS],
                           (F.col("weight") * budget * total / F.col("tokens")).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    expected = F.when(F.col("n_tokens") > 0, F.coalesce("_rate", F.lit(0.0))).otherwise(0.0)
    return (marked.join(rates, keys, "left").withColumn("expected_copies", expected)
            .withColumn("copies", F.floor(F.col("expected_copies") + draw).cast("int")).drop(*keys, "_rate"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder with its expected and drawn number of copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_documents(docs).drop("text")
