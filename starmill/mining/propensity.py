"""Purchase propensity model trained on customer attributes."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from starmill.schema import quoted

# Score assigned to every row when the training set is empty.
DEFAULT_SCORE = 0.5


class NotConverged(UserWarning):
    """Training reached the iteration limit before converging."""


def fit_propensity(
    training_df: DataFrame,
    label_col: str,
    numeric_features: Mapping[str, str],
    categorical_cols: Sequence[str],
    num_features: int = 1 << 12,
    max_iterations: int = 100,
    ridge_penalty: float = 0.02,
) -> PipelineModel:
    """Fit a logistic regression on the 0/1 ``label_col``; ``numeric_features`` maps names to SQL expressions.

    Categorical values are hashed into ``num_features`` dimensions, which should far exceed their cardinality;
    unseen values need no special handling. Each numeric feature gets a null indicator. Preprocessing is part
    of the pipeline, so a saved model can score raw rows. Warns with ``NotConverged`` if training reaches
    ``max_iterations``. If ``training_df`` is empty, the model assigns ``DEFAULT_SCORE`` to every row.
    """
    if training_df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {DEFAULT_SCORE}D AS _prior FROM __THIS__"
                )
            ]
        )
    features = {
        f"_{name}": f"CAST({quoted(name)} AS string)" for name in categorical_cols
    }
    for name, expr in numeric_features.items():
        features[f"_{name}"] = f"CAST({expr} AS double)"
        features[f"_{name}_unknown"] = f"CAST(isnull({expr}) AS double)"
    features_sql = ", ".join(
        f"{feature} AS {quoted(name)}" for name, feature in features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=num_features
        ),
        LogisticRegression(
            labelCol=label_col,
            family="binomial",
            regParam=ridge_penalty,
            maxIter=max_iterations,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(training_df)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        warnings.warn(
            f"The model of {label_col} has not converged in {max_iterations} iterations",
            NotConverged,
            2,
        )
    return model


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``score`` column with the predicted probability that the label is 1."""
    scored = model.transform(df)
    score = (
        scored["_prior"]
        if "_prior" in scored.columns
        else vector_to_array("probability")[1]
    )
    return scored.select(*df.columns, score.alias("score"))
