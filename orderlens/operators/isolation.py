"""Train and apply isolation forests on Spark, either globally or per group.

Rows are first aggregated into distinct feature vectors (*points*), weighted by row count. The
training sample and the score threshold are both computed from that table, so duplicate rows add
no cost and scores do not depend on row order or partitioning.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    count,
    explode,
    floor,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from orderlens.functions.numbers import nan_to_null, total
from orderlens.models.isolation import (
    fit_isolation_trees,
    make_path_length_scorer,
    compute_feature_contributions,
)
from orderlens.models.trees import TREES_SCHEMA, Trees
from orderlens.operators.frames import create_local_df, drop_null_keys
from orderlens.operators.quantiles import approx_quantiles, exact_quantiles
from orderlens.session import get_shuffle_parallelism
from orderlens.settings import AnomalySettings
from orderlens.sources.scratch import materialize, temporarily

# Target shard size for scoring a group. The group's forest is replicated to every shard.
ROWS_PER_SHARD = 100_000

# Probe sampling rate as a multiple of the training rate, and the hit count a heavy hitter almost certainly reaches.
_PROBE_DENSITY, _PROBE_HITS = 40, 4


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A trained isolation forest and its anomaly score threshold.

    Model size depends only on the settings (fewer than two nodes per sampled row), so it is
    serialized with the tasks and scoring needs no shuffle.
    """

    features: tuple[str, ...]
    trees: Trees
    score_cut: float | None = None

    def score(self) -> Column:
        """Return the isolation score: near 1 for easily isolated rows, about 0.5 or less for normal rows."""
        scorer = make_path_length_scorer(self.trees)

        @pandas_udf("double")
        def path_length_udf(points: pd.DataFrame) -> pd.Series:
            return pd.Series(scorer(_to_matrix(points)))

        # Mark the UDF nondeterministic so Spark does not inline it into a later filter and score every row twice.
        return _score_from_path_length(
            path_length_udf.asNondeterministic()(_feature_struct(self.features))
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``isolation_score``, ``score_cut``, ``iso_anomaly`` and the ``iso_score`` label (-1 or 1)."""
        threshold = lit(self.score_cut).cast("double")
        return _add_anomaly_labels(
            rows.withColumns({"isolation_score": self.score(), "score_cut": threshold})
        )

    def contributions(self) -> Column:
        """Return a struct with each feature's contribution to the row's score.

        The score is ``0.5 * 2 ** s``, where ``s`` is the sum of the fields. A negative
        contribution means that the feature made the row less anomalous.
        """
        trees, features = self.trees, list(self.features)

        @pandas_udf(", ".join(f"{name} double" for name in features))
        def contributions_udf(points: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                compute_feature_contributions(trees, _to_matrix(points)),
                columns=features,
            )

        return contributions_udf(_feature_struct(features))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the forest to a single-row DataFrame that can be stored as a table."""
        row = (
            list(self.features),
            self.score_cut,
            *(np.asarray(field).tolist() for field in self.trees),
        )
        return create_local_df(
            spark, [row], f"features array<string>, score_cut double, {TREES_SCHEMA}"
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "IsolationForest":
        """Deserialize a forest from the output of :meth:`to_frame`."""
        row = model_df.first()
        return cls(tuple(row["features"]), Trees.from_record(row), row["score_cut"])


def build_weighted_points(
    rows: DataFrame, features: Sequence[str], totals: Observation | None = None
) -> DataFrame:
    """Materialize each distinct ``point`` with its row count as ``weight``, imputing missing values with 0.

    If given, ``totals`` observes the total ``row_count`` during the write.
    """
    points = _count_points(rows, features, [])
    if totals is not None:
        points = points.observe(totals, total("weight").alias("row_count"))
    return materialize(points)


def train_forest(
    points: DataFrame,
    settings: AnomalySettings = AnomalySettings(),
    row_count: int | None = None,
) -> IsolationForest:
    """Train a forest without a threshold on the output of :func:`build_weighted_points`.

    With no points, every score is 0.5. Pass ``row_count``, if known, to skip the pass that sums the weights.
    """
    total_weight = (
        lit(row_count).cast("long")
        if row_count
        else points.agg(F.sum("weight")).scalar()
    )
    points_with_total = points.withColumn("group_weight", total_weight)
    return _train_single_forest(_sample_points(points_with_total, settings), settings)


def fit_forest_with_threshold(
    points: DataFrame,
    settings: AnomalySettings = AnomalySettings(),
    row_count: int | None = None,
) -> IsolationForest:
    """Train a forest and set its threshold to the exact ``1 - contamination`` quantile of the scores."""
    forest = train_forest(points, settings, row_count)
    scored_df = points.select("point.*", "weight").select(forest.score(), "weight")
    threshold_row = exact_quantiles(
        scored_df, "isolation_score", _threshold_quantile(settings), weight="weight"
    ).first()
    return replace(forest, score_cut=threshold_row["score_cut"])


def isolation_scores(
    rows: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Train a forest on ``rows``, then use it to score and label them."""
    return fit_forest_with_threshold(
        build_weighted_points(rows, settings.features), settings
    ).transform(rows)


def isolation_scores_with_approx_threshold(
    rows: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Like :func:`isolation_scores`, but shuffle only a sample and sketches, so shuffle size stays bounded.

    Training rows are sampled by a hash of all columns, so ``rows`` should include its ID columns.
    """
    with temporarily(rows) as staged_df:
        forest = _train_single_forest(_sample_rows(staged_df, settings), settings)
        scored_df = materialize(staged_df.withColumn("isolation_score", forest.score()))
    threshold = approx_quantiles(
        scored_df, "isolation_score", _threshold_quantile(settings)
    ).first()["score_cut"]
    return _add_anomaly_labels(
        scored_df.withColumn("score_cut", lit(threshold).cast("double"))
    )


def isolation_scores_by_group(
    rows: DataFrame, keys: Sequence[str], settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Score and label rows with a separate forest and threshold per group, dropping rows with a null key.

    The number of groups is unbounded, so the forests stay in a DataFrame and are cogrouped with
    their rows. Salting splits large groups across shards, even if all their rows are duplicates.
    """
    keys = list(keys)
    with temporarily(drop_null_keys(rows, keys)) as staged_df:
        scored_df = materialize(_scores_by_group(staged_df, keys, settings))
    thresholds = exact_quantiles(
        scored_df, "isolation_score", _threshold_quantile(settings), keys
    ).drop("value_count")
    return _add_anomaly_labels(scored_df.join(materialize(thresholds), keys))


def _scores_by_group(
    rows: DataFrame, keys: list[str], settings: AnomalySettings
) -> DataFrame:
    """Add a per-group ``isolation_score``. ``rows`` must be file-backed because the salt uses ``_metadata``."""
    features = list(settings.features)
    shard_count = ceil(count("*") / ROWS_PER_SHARD).alias("shard_count")
    group_sizes = materialize(
        rows.groupBy(keys).agg(count("*").alias("group_weight"), shard_count)
    )
    sample_df = _sample_points(
        _count_points(rows, features, keys).join(group_sizes, keys), settings
    )
    forests = _train_group_forests(sample_df, [*keys, "shard_count"], settings)

    def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
        trees = Trees.from_record(forest.to_pandas().iloc[0])
        path_lengths = make_path_length_scorer(trees)(
            np.column_stack(shard["point"].flatten())
        )
        return shard.drop_columns(["point", "shard"]).append_column(
            "path", pa.array(path_lengths)
        )

    shard_keys = [*keys, "shard"]
    num_partitions = get_shuffle_parallelism(rows.sparkSession)
    sharded_df = (
        rows.withColumn("salt", xxhash64("_metadata.file_name", "_metadata.row_index"))
        .join(group_sizes, keys)
        .select(
            *rows.columns,
            _feature_struct(features).alias("point"),
            pmod("salt", "shard_count").alias("shard"),
        )
    )
    replicas = materialize(forests).withColumn(
        "shard", explode(sequence(lit(0), F.col("shard_count") - 1))
    )
    return (
        sharded_df.repartition(num_partitions, *shard_keys)
        .groupBy(shard_keys)
        .cogroup(replicas.repartition(num_partitions, *shard_keys).groupBy(shard_keys))
        .applyInArrow(score_shard, f"{rows.schema.toDDL()}, path double")
        .select(*rows.columns, _score_from_path_length(F.col("path")))
    )


def explain_flags(
    rows: DataFrame, settings: AnomalySettings = AnomalySettings()
) -> DataFrame:
    """Return the anomalous rows with their ``<feature>_contribution`` columns and top feature as ``main_cause``."""
    forest = fit_forest_with_threshold(
        build_weighted_points(rows, settings.features), settings
    )
    flagged_df = (
        forest.transform(rows)
        .where("iso_anomaly")
        .withColumn("parts", forest.contributions())
    )
    contributions = {name: F.col("parts")[name] for name in settings.features}
    candidates = array(
        *(
            struct(col.alias("size"), lit(name).alias("name"))
            for name, col in contributions.items()
        )
    )
    return flagged_df.select(
        *rows.columns,
        "isolation_score",
        *(col.alias(f"{name}_contribution") for name, col in contributions.items()),
        array_max(candidates)["name"].alias("main_cause"),
    )


def _count_points(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    counts = rows.groupBy(*keys, *map(_impute_feature, features)).agg(
        count("*").alias("weight")
    )
    return counts.select(*keys, struct(*features).alias("point"), "weight")


def _sample_pool_size(settings: AnomalySettings) -> int:
    """Return the number of rows needed by all trees, plus a safety margin for sampling variance."""
    num_draws = settings.trees * settings.sample_size
    return num_draws + 12 * math.isqrt(num_draws) + 60


def _uniform_hash(settings: AnomalySettings, *columns: str) -> Column:
    """Hash ``columns`` to [0, 1) as a deterministic substitute for a random number."""
    return pmod(xxhash64(*columns, lit(settings.seed)), lit(2**52)) / 2**52


def _sample_points(points: DataFrame, settings: AnomalySettings) -> DataFrame:
    """Add ``copies``, each point's count in a training sample drawn uniformly from its group's rows."""
    expected = F.col("weight") * least(
        lit(1.0), _sample_pool_size(settings) / F.col("group_weight")
    )
    return points.withColumn(
        "copies",
        floor(expected)
        + (_uniform_hash(settings, "point") < expected % 1).cast("long"),
    )


def _sample_rows(rows: DataFrame, settings: AnomalySettings) -> DataFrame:
    """Draw the training sample before any shuffle.

    Duplicate rows share a hash, so they are sampled all or nothing. That would misrepresent heavy hitters (rows
    frequent enough to be expected in the sample), so a probe sample detects them and they are included in
    proportion to their exact counts.
    """
    row_count = rows.count()
    rate = min(_sample_pool_size(settings) / max(row_count, 1), 1.0)
    row_hash = F.col("chance")
    hashed_df = rows.select(
        _feature_struct(settings.features).alias("point"),
        _uniform_hash(settings, *rows.columns).alias("chance"),
    )
    probe_rate = min(_PROBE_DENSITY * rate, 1.0)
    probe_counts = (
        hashed_df.sample(fraction=probe_rate, seed=settings.seed)
        .groupBy("chance")
        .count()
    )
    heavy_hitters = materialize(
        probe_counts.where(F.col("count") >= min(_PROBE_HITS, 1 / rate)).where(
            row_hash >= rate
        )
    )
    sample_df = hashed_df.where(row_hash < rate).unionByName(
        hashed_df.join(heavy_hitters, "chance", "left_semi")
    )
    expected = F.col("count") * rate
    copies = when(expected >= 1, F.round(expected).cast("long")).when(
        row_hash < rate, F.col("count")
    )
    return (
        sample_df.groupBy("point", "chance")
        .count()
        .withColumns({"copies": copies, "group_weight": lit(row_count)})
    )


def _train_single_forest(
    sample_df: DataFrame, settings: AnomalySettings
) -> IsolationForest:
    forest_rows = _train_group_forests(sample_df, [], settings).collect()
    placeholder = np.zeros((1, len(settings.features)))
    trees = (
        Trees.from_record(forest_rows[0])
        if forest_rows
        else fit_isolation_trees(placeholder, 1, 1, settings.seed)
    )
    return IsolationForest(settings.features, trees)


def _train_group_forests(
    sample_df: DataFrame, keys: Sequence[str], settings: AnomalySettings
) -> DataFrame:
    """Train one forest per group from a sample representing ``group_weight`` rows. Only the sample is shuffled."""
    sample_df = sample_df.where(F.col("copies") > 0).select(
        *keys, "point.*", "copies", "group_weight"
    )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        samples = np.repeat(
            _to_matrix(group[list(settings.features)]), group["copies"], axis=0
        )
        population = int(group["group_weight"].iloc[0])
        trees = fit_isolation_trees(
            samples, settings.trees, settings.sample_size, settings.seed, population
        )
        return pd.DataFrame(
            [{**{key: group[key].iloc[0] for key in keys}, **trees._asdict()}]
        )

    schema = StructType(
        [*(sample_df.schema[key] for key in keys), *StructType.fromDDL(TREES_SCHEMA)]
    )
    return sample_df.groupBy(*keys).applyInPandas(fit_group, schema)


def _impute_feature(name: str) -> Column:
    return zeroifnull(nan_to_null(name)).alias(name)


def _feature_struct(features: Sequence[str]) -> Column:
    return struct(*map(_impute_feature, features))


def _to_matrix(points: pd.DataFrame) -> np.ndarray:
    return np.ascontiguousarray(points, dtype=np.float64)


def _score_from_path_length(normalized_path_length: Column) -> Column:
    return F.pow(2.0, -normalized_path_length).alias("isolation_score")


def _threshold_quantile(settings: AnomalySettings) -> dict[str, float]:
    return {"score_cut": 1 - settings.contamination}


def _add_anomaly_labels(scored_df: DataFrame) -> DataFrame:
    is_anomaly = coalesce(F.col("isolation_score") > F.col("score_cut"), lit(False))
    return scored_df.withColumns(
        {"iso_score": when(is_anomaly, -1).otherwise(1), "iso_anomaly": is_anomaly}
    )
