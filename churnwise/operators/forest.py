"""Random-forest churn classifier on three unscaled inputs.

100 unweighted Gini trees on bootstrap samples, one randomly chosen input per
split, grown as deep as Spark allows (30 levels).

A moderate number of training rows is fitted as it is.  Spark's bootstrap draws
depend on how rows are partitioned, so they are hash-partitioned by key into a
fixed number of partitions and sorted within them: the same seed and partition
count then grow the same trees on any cluster.

As every level of every tree reads every row, many rows are counted first: rows
with equal inputs and label always take the same way through a tree.  Spark draws
each row a Poisson(1) number of times, so ``n`` equal rows are drawn Poisson(n)
times together, and each tree is fitted with such counts as weights.  Inputs have
at most ``max_bins`` different values, as in any Spark tree, which bounds the
counted rows however many customers there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.features import FOREST_FEATURES, KEY, LABEL

#: Most training rows that are fitted without counting equal ones.
UNCOUNTED_ROWS = 250_000
#: Trees on counted rows that are fitted at the same time.
PARALLEL_FITS = 8
#: Counted rows per partition.
PARTITION_ROWS = 100_000


@dataclass
class ForestFit:
    """``model`` adds the columns named in ``votes``: class probabilities of each
    tree, or of the whole forest in a single column."""

    model: PipelineModel
    features: list
    votes: list


def _bins(counted: DataFrame, rows: DataFrame, features: list, max_bins: int) -> list:
    """Bucketizers for the features with more than ``max_bins`` different values."""
    distinct = counted.agg(*[F.count_distinct(c).alias(c) for c in features]).first()
    return [
        QuantileDiscretizer(
            numBuckets=max_bins, inputCol=c, outputCol=f"{c}_bin", relativeError=0.25 / max_bins, handleInvalid="error"
        ).fit(rows)
        for c in features
        if distinct[c] > max_bins
    ]


def bootstrap_counts(counted: DataFrame, inputs: list, trees: int, seed: int) -> DataFrame:
    """Add ``drawn``: how often each tree's bootstrap sample holds the ``count``
    equal rows that a row of ``counted`` stands for."""

    @F.pandas_udf("array<int>")
    def draw(key: pd.Series, count: pd.Series) -> pd.Series:
        return pd.Series(
            [np.random.default_rng([seed, k % 2**64]).poisson(n, trees).astype("int32") for k, n in zip(key.tolist(), count.tolist())]
        )

    return counted.withColumn("drawn", draw(F.xxhash64(*inputs), "count"))


def _fit_counted(rows: DataFrame, features: list, trees: int, max_bins: int, min_instances: int, seed: int, params: dict) -> list:
    """Pipeline stages of a forest grown on counted rows, one model per tree."""
    distinct = rows.groupBy(*features, "label").count().persist()
    bins = _bins(distinct, rows, features, max_bins)
    binned = {b.getInputCol(): b.getOutputCol() for b in bins}
    inputs = [binned.get(c, c) for c in features]
    counted = PipelineModel(stages=bins).transform(distinct).groupBy(*inputs, "label").agg(F.sum("count").alias("count")).persist()
    parts = 1 + counted.count() // PARTITION_ROWS
    dealt = counted.repartition(parts, *inputs).sortWithinPartitions(*inputs, "label")
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="error")
    samples = assembler.transform(bootstrap_counts(dealt, [*inputs, "label"], trees, seed)).select("features", "label", "drawn").persist()
    sizes = samples.agg(*[F.sum(F.col("drawn")[i]) for i in range(trees)]).first()
    distinct.unpersist()
    counted.unpersist()

    def grow(i: int) -> RandomForestClassificationModel:
        # A node's weight is its number of instances; half of one less leaves room for rounding.
        tree = RandomForestClassifier(
            weightCol="weight",
            probabilityCol=f"tree_{i}",
            numTrees=1,
            maxBins=max_bins,
            minWeightFractionPerNode=min((min_instances - 0.5) / sizes[i], 0.499),
            bootstrap=False,
            seed=seed + i,
            **params,
        )
        sample = samples.select("features", "label", F.col("drawn")[i].cast("double").alias("weight"))
        return tree.fit(sample.where(F.col("weight") > 0))

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        grown = list(pool.map(grow, range(trees)))
    samples.unpersist()
    return [*bins, assembler, *grown]


def fit_forest(
    train: DataFrame,
    features=FOREST_FEATURES,
    label: str = LABEL,
    trees: int = 100,
    max_depth: int = 30,
    max_bins: int = 1024,
    min_instances_per_node: int = 1,
    seed: int = 42,
    partitions: int | None = None,
    max_memory_mb: int = 1024,
    uncounted_rows: int = UNCOUNTED_ROWS,
) -> ForestFit:
    """Fit the forest; ``max_depth`` and ``min_instances_per_node`` bound tree
    size on large inputs.  With ``max_bins`` above the number of distinct values
    (usage scores have about 1,000), a split can fall between any two of them.

    Up to ``uncounted_rows`` rows are fitted as they are, in ``partitions``
    partitions.  Their deep trees are grown with node ids cached next to the rows
    (checkpointed every 10 levels to the session's checkpoint folder) and a larger
    per-iteration statistics budget, so fewer passes over the data are needed;
    the trees are the same.
    """
    features = list(features)
    rows = train.select(KEY, *features, F.col(label).cast("double").alias("label"))
    params = {
        "featuresCol": "features",
        "labelCol": "label",
        "rawPredictionCol": "",
        "predictionCol": "",
        "maxDepth": max_depth,
        "featureSubsetStrategy": "1",
        "impurity": "gini",
    }
    if rows.count() > uncounted_rows:
        params["maxMemoryInMB"] = max(1, max_memory_mb // PARALLEL_FITS)
        stages = _fit_counted(rows, features, trees, max_bins, min_instances_per_node, seed, params)
        return ForestFit(PipelineModel(stages=stages), features, [f"tree_{i}" for i in range(trees)])

    parts = partitions or int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = rows.repartition(parts, KEY).sortWithinPartitions(KEY)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        probabilityCol="forest",
        numTrees=trees,
        maxBins=max_bins,
        minInstancesPerNode=min_instances_per_node,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=max_memory_mb,
        **params,
    )
    model = forest.fit(assembler.transform(data))
    return ForestFit(PipelineModel(stages=[assembler, model]), features, ["forest"])


def forest_probability(fit: ForestFit, df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` (mean tree probability of churn) and
    ``prediction`` (class with the higher mean probability).

    Different inputs are scored once and joined to their rows."""
    scored = fit.model.transform(df.select(*fit.features).distinct())
    joined = VectorAssembler(inputCols=fit.votes, outputCol="votes", handleInvalid="error").transform(scored)
    # Probabilities of staying and of churn take turns.
    votes = joined.select(*fit.features, vector_to_array("votes").alias("votes")).select(
        *fit.features,
        F.aggregate(F.filter("votes", lambda _, i: i % 2 == 0), F.lit(0.0), lambda a, b: a + b).alias("stay"),
        F.aggregate(F.filter("votes", lambda _, i: i % 2 == 1), F.lit(0.0), lambda a, b: a + b).alias("churn"),
    )
    scores = votes.select(
        *fit.features,
        (F.col("churn") / len(fit.votes)).alias("churn_probability"),
        (F.col("churn") > F.col("stay")).cast("int").alias("prediction"),
    )
    return df.join(scores, fit.features).select(*df.columns, "churn_probability", "prediction")
