"""The CLI. Each command is a function: required parameters become positional arguments, the rest options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadlake.jobs import (
    consolidate,
    ingest,
    preprocess,
    quality,
    serve,
    train,
    workflow,
)
from roadlake.jobs.curate import CuratedTable
from roadlake.ml.features import TASKS
from roadlake.operators.audit import audit_raw_files, audit_topic_delivery
from roadlake.operators.records import restore_types
from roadlake.plans.listing import named_queries
from roadlake.session import build_session
from roadlake.sources.delimited import read_cleaned, read_mixed_delimited
from roadlake.sources.search_service import HttpSearchService
from roadlake.sources.topics import open_topic
from roadlake.sources.zones import read_processed_zone, read_raw_zone
from roadlake.streaming import alerts, documents, enrich, landing, monitors
from roadlake.workspace import clear_scratch, shared_folder

STREAMS = {
    "drop-repeats": landing.drop_repeats,
    "throughput": monitors.throughput,
    "sessions": monitors.load_sessions,
    "dashboard": monitors.dashboard_counts,
    "documents": documents.index_documents,
    "alerts": alerts.hotspot_alerts,
}


def _get_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"{name} is none of: {', '.join(choices)}")
    return choices[name]


def _layouts(spark: SparkSession, downloads: str):
    """Show each yearly file's delimiter, missing and extra columns and malformed lines."""
    return read_mixed_delimited(spark, downloads).layout_report()


def _validate(spark: SparkSession, source: str, passed: str, quarantine: str):
    """Validate the cleaned accidents against their documented ranges and quarantine invalid rows."""
    return quality.validate(read_cleaned(spark, source), passed, quarantine)


def _sample(
    spark: SparkSession, source: str, folder: str, fraction: float = 0.1, seed: int = 0
):
    """Save a deterministic sample of the cleaned accidents."""
    return quality.save_sample(read_cleaned(spark, source), folder, fraction, seed)


def _publish(spark: SparkSession, source: str, topic: str):
    """Publish the cleaned accidents to a topic."""
    return ingest.publish_accidents(spark, source, open_topic(topic))


def _land(spark: SparkSession, topic: str, raw: str, reload: bool = False):
    """Land new messages in the raw zone, or fully reload the zone from the topic."""
    loader = landing.RawZoneLoader(spark, open_topic(topic), raw)
    return loader.reload() if reload else loader.land()


def _ingest(spark: SparkSession, source: str, topic: str, raw: str):
    """Publish the cleaned accidents, land them in the raw zone, and reconcile row counts."""
    return ingest.ingest(spark, source, open_topic(topic), raw)


def _audit_topic(spark: SparkSession, topic: str):
    """Show gaps and late, duplicate and malformed messages for each topic partition."""
    return audit_topic_delivery(open_topic(topic).read(spark))


def _audit_landing(
    spark: SparkSession, topic: str, raw: str, rows_per_file: int = 5000
):
    """Land new messages and show the row counts, offsets and durations of all batches so far."""
    return ingest.land_and_audit(spark, open_topic(topic), raw, rows_per_file)


def _audit_raw(spark: SparkSession, raw: str):
    """Show each raw file's counts of rows, rows in the wrong partition and usable coordinates."""
    return audit_raw_files(read_raw_zone(spark, raw))


def _register(spark: SparkSession, processed: str, schema: str, sql: str = ""):
    """Register the processed zone as a SQL table and a narrow view, and optionally query them."""
    table_names = serve.publish_tables(spark, processed, schema)
    return spark.sql(sql) if sql else table_names


def _load(spark: SparkSession, export: str, url: str):
    """Load exported batches into a search service."""
    return serve.load_search_service(spark, export, HttpSearchService(url))


def _dashboard(spark: SparkSession, processed: str, folder: str):
    """Refresh the data for the dashboard's three panels."""
    return serve.refresh_dashboard(read_processed_zone(spark, processed), folder)


def _curate(spark: SparkSession, source: str, table: str):
    """Write the cleaned accidents as a new version of a curated table."""
    return CuratedTable(spark, table).load_accidents(read_cleaned(spark, source))


def _merge(spark: SparkSession, topic: str, table: str):
    """Upsert new and corrected accidents from a topic into a curated table."""
    return CuratedTable(spark, table).merge_messages(open_topic(topic).read(spark))


def _reissue(spark: SparkSession, downloads: str, table: str, years: str):
    """Overwrite the given years (e.g. 2019,2020) of a curated table with data from the yearly files."""
    cleaned_df, _ = read_mixed_delimited(spark, downloads).clean()
    return CuratedTable(spark, table).replace_years(
        restore_types(cleaned_df), [int(year) for year in years.split(",")]
    )


def _train(
    spark: SparkSession,
    source: str,
    model: str,
    task: str = "lighting",
    algorithm: str = "forest",
):
    """Train, evaluate and save a lighting or severity model: logistic, forest or boosted."""
    return train.train_classifier(
        read_cleaned(spark, source), _get_choice(TASKS, task), algorithm, model
    )[1]


def _tune(spark: SparkSession, source: str, model: str, task: str = "lighting"):
    """Tune a random forest's depth and tree count on a validation set and save the best model."""
    return train.tune_forest(
        read_cleaned(spark, source), _get_choice(TASKS, task), model
    )


def _stream(spark: SparkSession, kind: str, topic: str, folder: str):
    """Run a streaming job on new messages: drop-repeats, throughput, sessions, dashboard, documents or alerts."""
    return _get_choice(STREAMS, kind)(spark, open_topic(topic), folder)


def _fill(spark: SparkSession, topic: str, fill_values: str, folder: str):
    """Impute missing values in new messages using saved fill values and append the results."""
    return enrich.impute_messages(spark, open_topic(topic), fill_values, folder)


def _score(spark: SparkSession, topic: str, model: str, folder: str):
    """Score new messages with a saved severity model and append the results."""
    return enrich.score_severity(spark, open_topic(topic), model, folder)


def _run(spark: SparkSession, source: str, root: str, schema: str, topic: str = ""):
    """Run every stage from the cleaned file to the SQL table and the search export."""
    return workflow.run_workflow(
        spark, source, root, schema, open_topic(topic) if topic else None
    )


def _query(spark: SparkSession, name: str, data_dir: str, output: str = ""):
    """Run a named query on a folder of tables, and show the result or write it to a new Parquet folder."""
    result = _get_choice(named_queries(), name)(spark, data_dir)
    return result.write.parquet(output) if output else result


COMMANDS: dict[str, Callable] = {
    "layouts": _layouts,
    "combine": consolidate.combine_files,
    "consolidate": consolidate.consolidate_files,
    "explore": quality.explore,
    "validate": _validate,
    "sample": _sample,
    "publish": _publish,
    "land": _land,
    "ingest": _ingest,
    "audit-topic": _audit_topic,
    "audit-raw": _audit_raw,
    "audit-landing": _audit_landing,
    "audit-processed": serve.audit_processed_files,
    "repair": ingest.repair_raw_zone,
    "preprocess": preprocess.build_processed_zone,
    "learn-fills": preprocess.save_fill_values,
    "register": _register,
    "refresh": serve.refresh_table,
    "export": serve.export_documents,
    "load": _load,
    "dashboard": _dashboard,
    "curate": _curate,
    "merge": _merge,
    "reissue": _reissue,
    "train": _train,
    "tune": _tune,
    "compare": train.compare_models,
    "stream": _stream,
    "fill": _fill,
    "score": _score,
    "run": _run,
    "query": _query,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roadlake", description="Spark jobs on road-accident records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        summary = inspect.getdoc(command).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif default is False:
                subparser.add_argument(option, action="store_true")
            elif isinstance(default, str | int | float):
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help=f"default: {default!r}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print its result, and clean up intermediate tables."""
    args = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("roadlake").setLevel(logging.INFO)
    spark = build_session()
    logging.getLogger(__name__).info(
        "intermediate tables go to %s", shared_folder(spark)
    )
    try:
        result = COMMANDS[args.pop("command")](spark, **args)
        if isinstance(result, DataFrame):
            result.show(50, truncate=40)
        elif result is not None:
            print(result)
    finally:
        clear_scratch(spark)
