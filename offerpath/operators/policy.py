"""Derive a greedy policy from a model (``premise``, ``conclusion``, ``value``).

Non-finite values are ignored. Actions rank by descending value, then by ascending conclusion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import NumericType, StringType

from offerpath.checks import require_columns
from offerpath.functions.numbers import is_finite
from offerpath.operators.joins import lookup
from offerpath.operators.ranking import best_by, best_score, rank_all, rank_top

MODEL_COLUMNS = {"premise": StringType, "conclusion": StringType, "value": NumericType}


def finite_actions(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Validate the model schema and return the servable rows: those with a finite value."""
    require_columns(model.schema, MODEL_COLUMNS, "the model")
    return model.select(*by, *MODEL_COLUMNS).where(is_finite(col("value")))


def model_states(model: DataFrame) -> DataFrame:
    """Return each distinct ``state`` with an action, excluding items seen only as conclusions."""
    return finite_actions(model).select(col("premise").alias("state")).distinct()


def greedy_actions(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the highest-value action for each premise."""
    return (
        finite_actions(model, by)
        .groupBy(*by, "premise")
        .agg(best_by(col("value"), "conclusion").alias("best"))
        .select(*by, "premise", "best.conclusion", best_score("best").alias("value"))
    )


def top_actions(model: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` actions per premise with their ``rank``. Short lists are not padded."""
    ranked = rank_top(finite_actions(model), ["premise"], "value", "conclusion", k)
    return ranked.select("premise", "rank", "conclusion", "value")


def ranked_actions(model: DataFrame) -> DataFrame:
    """Return every action with its ``rank`` within its premise. Duplicates get separate ranks."""
    ranked = rank_all(finite_actions(model), ["premise"], "value", "conclusion")
    return ranked.select("premise", "rank", "conclusion", "value")


def lookup_actions(
    requests: DataFrame, model: DataFrame, state_col: str = "state"
) -> DataFrame:
    """Inner-join each request to every ``conclusion`` and ``value`` for its state."""
    valid_requests = requests.where(col(state_col).isNotNull())
    return lookup(
        valid_requests, finite_actions(model), [(state_col, "premise")], "inner"
    )


def _nest(actions: DataFrame, *extra_keys: str) -> DataFrame:
    entry = struct(
        (-col("value")).alias("order"), col("conclusion").alias("state"), "value"
    )
    best_first = sort_array(collect_list(entry))
    return actions.groupBy(col("premise").alias("state"), *extra_keys).agg(
        count("*").cast("int").alias("n_actions"),
        transform(best_first, lambda action: action.dropFields("order")).alias(
            "action_values"
        ),
    )


def nest_actions(model: DataFrame) -> DataFrame:
    """Collect each state's actions into one array, best first, for loading into a key-value store.

    A state's entire array must fit in one row. `paginate_actions` has no such limit, and this
    library's serving operators read the flat model.
    """
    return _nest(finite_actions(model))


def paginate_actions(model: DataFrame, page_size: int) -> DataFrame:
    """Like `nest_actions`, but with one row per ``page`` of up to ``page_size`` actions."""
    page = ceil(col("rank") / page_size).cast("int")
    return _nest(ranked_actions(model).withColumn("page", page), "page")
