"""Predict composers from titles and performers for songs that search cannot resolve.

The number of classes grows with the catalog, so the model is a lookup table, not a weight matrix.
Each feature (a title, title token or performer) votes for its most frequent composer, weighted by
its precision gain over that composer's prior. Catalog numbers and rare titles are therefore strong
signals, while common words carry no weight even if one composer dominates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit, when

from ritornel.catalog import Catalog
from ritornel.functions.text import fold, words
from ritornel.operators.frames import union_all
from ritornel.operators.joins import skew_join
from ritornel.operators.merging import remap_foreign_key
from ritornel.plans.dedupe.stages import name_mapping
from ritornel.plans.reports.details import named_credits
from ritornel.sources.scratch import materialize, materialize_with_metrics

# Pseudo-counts of songs by other composers, per feature type. Performers record works by many
# composers, so they need more supporting examples to reach the same precision.
SMOOTHING = {"title": 0.5, "word": 0.5, "performer": 3.0}

# Exponent applied to the precision gain, so one strong feature outweighs several weak ones.
VOTE_POWER = 3

# Vote weight reserved for "other composer", so a single weak feature cannot give high confidence.
ABSTENTION_WEIGHT = 0.1


def predict_missing_composers(catalog: Catalog, hold_out_every: int = 7) -> DataFrame:
    """Predict a composer, with a confidence score, for each unlabelled or held-out song.

    Composers with the same name share their lowest id as a label. Labelled songs whose id is a
    multiple of ``hold_out_every`` are excluded from training and returned for evaluation. Songs
    with no informative features get the majority label, with a confidence of 0.
    """
    is_training = col("split") == "train"
    songs, metrics = materialize_with_metrics(
        _split_songs(catalog, hold_out_every), num_training=count_if(is_training)
    )
    label_counts = songs.filter(is_training).groupBy("label").count()
    priors = label_counts.selectExpr(
        "label AS candidate", f"count / {metrics['num_training']} AS share"
    )
    features = materialize(skew_join(_extract_features(catalog), songs, "song_id"))
    model = _fit_feature_votes(features.filter(is_training), priors)
    predictions = (
        skew_join(features.filter(~is_training), model, ["kind", "clue"])
        .groupBy("song_id", "candidate")
        .agg(F.round(F.sum("vote"), 12).alias("support"))
        .groupBy("song_id")
        .agg(
            expr("min_by(candidate, struct(-support, candidate)) AS predicted"),
            expr(
                f"round(max(support) / (sum(support) + {ABSTENTION_WEIGHT}D), 6) AS confidence"
            ),
        )
    )
    majority_label = label_counts.agg(
        expr("min_by(label, struct(-count, label))")
    ).scalar()
    return (
        songs.filter(~is_training)
        .join(predictions, "song_id", "left")
        .select(
            "song_id",
            "split",
            col("label").alias("true_composer_id"),
            coalesce("predicted", majority_label).alias("predicted_composer_id"),
            coalesce("confidence", when(majority_label.isNotNull(), 0.0)).alias(
                "confidence"
            ),
        )
    )


def _split_songs(catalog: Catalog, hold_out_every: int) -> DataFrame:
    """Assign each song a ``label`` and ``split``, excluding songs with a dangling composer id."""
    identity_labels = catalog.composer.selectExpr("composer_id", "composer_id AS label")
    labels = remap_foreign_key(
        identity_labels, "label", name_mapping(catalog, "composer")
    )
    split = (
        when(col("label").isNull(), "missing")
        .when(col("song_id") % hold_out_every == 0, "test")
        .otherwise("train")
    )
    return (
        skew_join(catalog.song, labels, "composer_id", "left")
        .filter("composer_id IS NULL OR label IS NOT NULL")
        .select("song_id", "label", split.alias("split"))
    )


def _extract_features(catalog: Catalog) -> DataFrame:
    titled_songs = catalog.song.dropna(subset="title")
    credits = skew_join(named_credits(catalog), catalog.recording, "recording_id")
    features_by_kind = {
        "title": titled_songs.select("song_id", fold("title").alias("clue")),
        "word": titled_songs.select("song_id", explode(words("title")).alias("clue")),
        "performer": credits.select(
            "song_id", fold("performer_name").alias("clue")
        ).distinct(),
    }
    return union_all(
        df.withColumn("kind", lit(kind)) for kind, df in features_by_kind.items()
    )


def _fit_feature_votes(features: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute the ``candidate`` label and ``vote`` weight for each informative feature."""
    smoothing = coalesce(
        *(when(col("kind") == kind, count) for kind, count in SMOOTHING.items())
    )
    top_candidates = (
        features.groupBy("kind", "clue", "label")
        .count()
        .groupBy("kind", "clue")
        .agg(
            expr("min_by(label, struct(-count, label)) AS candidate"),
            (F.max("count") / (F.sum("count") + smoothing)).alias("precision"),
        )
    )
    return (
        skew_join(top_candidates, priors, "candidate")
        .filter("precision > share")
        .withColumn(
            "vote", expr(f"pow((precision - share) / (1 - share), {VOTE_POWER})")
        )
    )
