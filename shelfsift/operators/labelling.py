"""Learn word-label associations to suggest categories or tags for unlabelled records.

An *example* has the columns ``fingerprint``, ``words``, ``labels`` and ``held_out``. The model is a table
of word-label weights, so neither the vocabulary nor the set of labels has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    split,
    sqrt,
    struct,
)

from shelfsift.functions.text import key_form
from shelfsift.operators.ordering import first_per_group, top_per_group
from shelfsift.operators.skew import lookup_join, salted_join
from shelfsift.schemas import CRAWL_ORDER
from shelfsift.workspace import materialize

# Minimum fraction of a word's examples that must have a label; weaker associations are noise.
_MIN_CONFIDENCE = 0.02
_Z_SCORE = 3

# Sentinel token in every example. It maps to the most common labels, the fallback when words give no signal.
_ANY_WORD = ""


def build_labelled_examples(
    validated: DataFrame, text: Column, labels: Column, *passthrough_cols: str
) -> DataFrame:
    """Build an example from each fingerprint's earliest named record, holding out fingerprints starting with 0-2."""
    named_records = validated.filter(
        ~col("cleaning_error") & col("name_or_title").isNotNull()
    )
    return first_per_group(
        named_records, ["fingerprint"], ["run_id", *CRAWL_ORDER]
    ).select(
        "fingerprint",
        *passthrough_cols,
        col("fingerprint").rlike("^[012]").alias("held_out"),
        array_union(array(lit(_ANY_WORD)), split(key_form(text), " ")).alias("words"),
        array_distinct(array_compact(labels)).alias("labels"),
    )


def _wilson_lower_bound(hits: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, which discounts proportions from small samples."""
    z = _Z_SCORE
    return (hits + z * z / 2 - z * sqrt(hits * (1 - hits / trials) + z * z / 4)) / (
        trials + z * z
    )


def train(examples: DataFrame, top_k: int) -> DataFrame:
    """Train the model, weighting each word-label pair by the lower bound of P(label | word) minus the ``prior``."""
    training = examples.filter(~col("held_out") & (size("labels") > 0))
    # One aggregation also yields per-word totals (via the null label) and per-label totals (via _ANY_WORD).
    labels_with_total = array_append("labels", lit(None).cast("string"))
    counts = materialize(
        training.select(explode("words").alias("word"), "labels")
        .select("word", explode(labels_with_total).alias("label"))
        .groupBy("word", "label")
        .count()
    )
    is_total = col("label").isNull()
    is_any_word = col("word") == _ANY_WORD
    priors = counts.filter(is_any_word & ~is_total).select(
        "label", (col("count") / max(training.count(), 1)).alias("prior")
    )
    word_totals = counts.filter(is_total & ~is_any_word).select(
        "word", col("count").alias("examples")
    )
    weight = _wilson_lower_bound(col("count"), col("examples")) - col("prior")
    candidates = counts.filter(~is_total).join(word_totals, "word")
    candidates = candidates.filter(col("count") >= _MIN_CONFIDENCE * col("examples"))
    positive_pairs = lookup_join(candidates, priors, ["label"]).filter(weight > 0)
    weights = positive_pairs.select("word", "label", weight.alias("weight"), "prior")
    fallback_labels = priors.orderBy(desc("prior"), "label").limit(top_k)
    return weights.unionByName(
        fallback_labels.withColumns({"word": lit(_ANY_WORD), "weight": lit(0.0)})
    )


def suggest(examples: DataFrame, model: DataFrame, top_k: int) -> DataFrame:
    """Replace ``words`` with ``suggested``, the ``top_k`` labels in descending score order."""
    scores = (
        salted_join(
            examples.select("fingerprint", explode("words").alias("word")),
            model,
            ["word"],
        )
        .groupBy("fingerprint", "label")
        .agg(
            (F.sum(col("weight").cast("decimal(8,7)")) + F.max("prior")).alias("score")
        )
    )
    top_labels = top_per_group(scores, ["fingerprint"], [desc("score"), "label"], top_k)
    predictions = top_labels.groupBy("fingerprint").agg(
        sort_array(collect_list(struct("rank", "label")))["label"].alias("suggested")
    )
    return (
        examples.drop("words")
        .join(predictions, "fingerprint", "left")
        .withColumn("suggested", coalesce("suggested", array()))
    )


def evaluate(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the held-out hit rates of the model and of a most-common-labels baseline."""
    baseline_labels = [
        row["label"] for row in model.filter(col("word") == _ANY_WORD).collect()
    ]
    metric_inputs = {
        "hit_rate": col("suggested"),
        "baseline_hit_rate": lit(baseline_labels).cast("array<string>"),
    }
    return predictions.filter(col("held_out") & (size("labels") > 0)).agg(
        count("*").alias("held_out_examples"),
        *(
            avg(arrays_overlap("labels", predicted).cast("int")).alias(name)
            for name, predicted in metric_inputs.items()
        ),
    )
