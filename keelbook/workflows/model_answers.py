"""Run the nine report queries against the two validated models instead of the raw extracts.

Fleet usage queries run on the id-keyed model, and sailing record queries on the natural-key model.
Each query sees only the rows its model accepted: a boat whose trips were all rejected counts as
idle, and a rejected location is excluded from the locations that must be visited.
"""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelbook.loads import id_key_model, natural_key_model
from keelbook.loads.rebuild import stage_common_references, rebuild
from keelbook.opening import open_model_tables, open_registry
from keelbook.operators.joins import union_all
from keelbook.operators.sparse import searched_once
from keelbook.plans import fleet_usage_by_id, sailing_records
from keelbook.session import run_concurrently
from keelbook.sources.registry import Registry
from keelbook.sources.schema import CREW, TRIPS
from keelbook.sources.store import VersionedStore
from keelbook.sources.workspace import scratch_scope

NAMESPACE_PREFIX = "validated_"
ANSWERS = "answers"


def load_models(
    extracts: Registry, models_dir: str, prefix: str = NAMESPACE_PREFIX
) -> None:
    """Rebuild both models concurrently, each in a namespace and directory named `<prefix><model>`.

    The duplicates and foreign key references of the crew and trips tables are computed once and
    shared by both loads.
    """
    models = (id_key_model.MODEL, natural_key_model.MODEL)
    shared_tables = [(extracts.rows(table.name), table.key) for table in (CREW, TRIPS)]
    with scratch_scope(extracts.spark), searched_once(extracts.spark, shared_tables):
        references = stage_common_references(extracts, models)
        run_concurrently(
            extracts.spark,
            lambda model: rebuild(
                extracts, model, prefix + model.name, models_dir, references
            ),
            models,
        )


def answer_questions(
    spark: SparkSession, models_dir: str, prefix: str = NAMESPACE_PREFIX
) -> DataFrame:
    """Return the query results for the latest load, by `model`, `section` and `subject`.

    No extracts are read. The results overwrite the previous report in the store at
    `<models_dir>/answers`, partitioned by section.
    """

    def build_usage_report() -> DataFrame:
        tables = open_model_tables(
            spark, f"{models_dir}/{prefix}{id_key_model.MODEL.name}"
        )
        answers = fleet_usage_by_id.report(tables).withColumnRenamed(
            "answer", "subject"
        )
        return answers.select(F.lit("id_key").alias("model"), "*")

    def build_records_report() -> DataFrame:
        registry = open_registry(
            spark, f"{models_dir}/{prefix}{natural_key_model.MODEL.name}"
        )
        return sailing_records.report(registry).select(
            F.lit("natural_key").alias("model"), "*"
        )

    store = VersionedStore(spark, f"{models_dir}/{ANSWERS}")
    with scratch_scope(spark):
        answers = union_all(
            run_concurrently(spark, call, (build_usage_report, build_records_report))
        )
        store.commit(replace={ANSWERS: answers}, partition_by={ANSWERS: "section"})
    return store.read(ANSWERS)
