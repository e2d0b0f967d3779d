"""Learning jobs: daily demand forecasts per borough and a borough classifier for stations.

Both build their training tables with DataFrame aggregations (one row per borough-day or per
station), so only aggregated rows reach the model step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import trip_edges


def _daily(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct hires per (non-null start borough, start day)."""
    from ..functions.trips import station_key
    from ..session import broadcast_if_small
    seed = broadcast_if_small(stations.select(F.col("station_name").alias("_k"), "borough"))
    t = trips.select("rental_id", F.to_date("start_date").alias("day"),
                     station_key("startstation_name").alias("_k"))
    return (t.join(seed, "_k").groupBy("borough", "day")
             .agg(F.count_distinct("rental_id").cast("long").alias("hires")))


def demand_forecast_by_borough(trips: DataFrame, stations: DataFrame, cutoff: str | None = None,
                               horizon: int = 28, half_life: int = 28) -> DataFrame:
    """Forecast daily hires per borough for ``horizon`` days from ``cutoff``.

    The model is a seasonal level: for each borough and weekday, the weighted mean of that
    weekday's hires over all days before the cutoff (days without hires count as zero). A day's
    weight halves with every ``half_life`` days of age. ``cutoff`` defaults to 28 days before the
    last start day of any hire.
    """
    daily = _daily(trips, stations)
    days = trips.agg(F.to_date(F.min("start_date")).alias("first"), F.to_date(F.max("start_date")).alias("last"))
    cut = F.date_sub("last", 28) if cutoff is None else F.to_date(F.lit(cutoff))
    span = days.select("first", cut.alias("cut")).collect()[0]
    c, first = F.lit(span["cut"]).cast("date"), F.lit(span["first"]).cast("date")

    def weight(day: Column) -> Column:
        return F.pow(F.lit(0.5), F.datediff(c, day) / half_life)

    hires = daily.where(F.col("day") < c).groupBy("borough", F.dayofweek("day").alias("dow")).agg(
        F.sum(F.col("hires") * weight(F.col("day"))).alias("hires"))
    calendar = (daily.sparkSession.range(1)
                     .select(F.explode(F.when(first < c, F.sequence(first, F.date_sub(c, 1)))).alias("day"))
                     .groupBy(F.dayofweek("day").alias("dow")).agg(F.sum(weight(F.col("day"))).alias("days")))
    level = hires.join(F.broadcast(calendar), "dow").select("borough", "dow", (F.col("hires") / F.col("days")).alias("predicted"))
    future = hires.select("borough").distinct().select(
        "borough", F.explode(F.sequence(c, F.date_add(c, horizon - 1))).alias("day"))
    return (future.withColumn("dow", F.dayofweek("day")).join(level, ["borough", "dow"], "left")
                  .select("borough", "day", F.coalesce("predicted", F.lit(0.0)).alias("predicted")))


def station_features(trips: DataFrame, stations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per station key: share of its (non-self) trip links going to each seed borough.

    A station without such links has 0 everywhere, so a model falls back on how common boroughs are.
    """
    e = trip_edges(trips)
    und = (e.select("src", "dst", "w").union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
            .withColumn("dst", F.when(F.col("src") != F.col("dst"), F.col("dst"))))
    seed = (stations.groupBy(F.col("station_name").alias("dst"))
                    .agg(F.countDistinct("borough").alias("_n"), F.min("borough").alias("nb")))
    seed = seed.where(F.col("_n") == 1).select("dst", "nb")
    boroughs = sorted(r["nb"] for r in seed.select("nb").distinct().collect())
    # pivot on a borough index: names may differ only in case, which column names cannot
    idx = F.array_position(F.lit(boroughs), F.col("nb")).cast("int")
    slots = list(range(1, len(boroughs) + 1))
    links = und.join(seed, "dst", "left").withColumn("slot", idx).groupBy("src").pivot("slot", slots).agg(F.sum("w"))
    names = [str(i) for i in slots]
    filled = links.fillna(0, subset=names)
    total = F.greatest(sum((F.col(f"`{n}`") for n in names), F.lit(0)), F.lit(1))
    feats = filled.select(F.col("src").alias("station_key"),
                          *[(F.col(f"`{n}`") / total).alias(f"f{i}") for i, n in enumerate(names)])
    return feats, boroughs


def unmapped_station_classifier(trips: DataFrame, stations: DataFrame, seed: int = 7,
                                holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Train a multinomial logistic regression on mapped stations; label the unmapped ones.

    Returns ``(predictions, holdout_accuracy)``: predictions are ``(station_key, borough,
    probability)`` for station keys used by hires that the seed does not map to exactly one
    borough; the accuracy is measured on a held-out share of the mapped stations.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StringIndexer, VectorAssembler, IndexToString

    feats, boroughs = station_features(trips, stations)
    cols = [f"f{i}" for i in range(len(boroughs))]
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    seed_rows = (stations.groupBy(F.col("station_name").alias("station_key"))
                         .agg(F.countDistinct("borough").alias("_n"), F.min("borough").alias("label_name")))
    mapped = seed_rows.where(F.col("_n") == 1).select("station_key", "label_name")
    labelled = assembled.join(mapped, "station_key")
    unlabelled = assembled.join(mapped, "station_key", "left_anti")
    indexer = StringIndexer(inputCol="label_name", outputCol="label").fit(labelled)
    data = indexer.transform(labelled)
    train, test = data.randomSplit([1 - holdout, holdout], seed)
    lr = LogisticRegression(maxIter=100, regParam=0.01)
    model = lr.fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    final = lr.fit(data)
    to_name = IndexToString(inputCol="prediction", outputCol="borough", labels=indexer.labels)
    pred = to_name.transform(final.transform(unlabelled))
    from pyspark.ml.functions import vector_to_array
    out = pred.select("station_key", "borough",
                      F.array_max(vector_to_array("probability")).alias("probability"))
    return out, float(acc or 0.0)
