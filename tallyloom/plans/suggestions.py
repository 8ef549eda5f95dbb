"""Train and apply the model that suggests chart columns for new sheets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.functions.columns import timestamp_ntz_literal
from tallyloom.operators import lenient, role_model
from tallyloom.operators.picks import resolve_selections
from tallyloom.operators.table_sets import TableSet
from tallyloom.sinks.store import Store
from tallyloom.staging import stage_all, staging_scope


@staging_scope()
def learn_roles(
    sheets: TableSet, changes: DataFrame, train_before: datetime, folder: str
) -> Store:
    """Train on sheets pasted before ``train_before``, and suggest column roles for the remaining sheets.

    Publishes the ``model``, the ``suggestions`` generated from the saved model, and their ``accuracy``
    against the holdout sheets' user selections, which are never used for training or inference.
    """
    column_profiles = lenient.profile(sheets, "pasted_at")
    candidates, selections = stage_all(
        role_model.build_candidates(column_profiles, "pasted_at"),
        resolve_selections(changes, sheets.tables),
    )
    is_training = col("pasted_at") < timestamp_ntz_literal(train_before)
    holdout = candidates.filter(~is_training)
    store = Store(changes.sparkSession, folder).write(
        {"model": role_model.train(candidates.filter(is_training), selections)}
    )
    store.write({"suggestions": role_model.suggest(store.read("model"), holdout)})
    store.write(
        {
            "accuracy": role_model.accuracy(
                store.read("suggestions"), holdout, selections
            )
        }
    )
    return store.commit(trained_before=train_before.isoformat())
