"""Validate each account's rule file and sync the committed rules with it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertide.catalog import job
from advertide.functions.text import strip_whitespace
from advertide.operators.sequences import with_row_numbers
from advertide.sinks.versioned import VersionedTable
from advertide.sources.tables import SCHEMAS, read_table
from advertide.workspace import resolve_job_folder, staged

# Per-account limits imposed by the feed service.
MAX_RULES = 5
MAX_RULE_LENGTH = 512

_FILE_ORDER = ("account_id", "line_no")


def parse_desired_rules(rule_lines: DataFrame) -> DataFrame:
    """Return each rule file line as a trimmed ``rule_text``, including blanks and duplicates."""
    return rule_lines.select(
        *_FILE_ORDER, strip_whitespace(rule_lines.line_text).alias("rule_text")
    )


def validate_rules(rule_lines: DataFrame, committed_rules: DataFrame) -> DataFrame:
    """Return the first failed check, or ``ok``, per account with a rule file or committed rules."""
    rules = parse_desired_rules(rule_lines).unionByName(
        committed_rules.select("account_id"), allowMissingColumns=True
    )
    count = F.count("rule_text")
    length = F.length("rule_text")
    outcome = (
        F.when(count == 0, "no_rules")
        .when(F.min(length) == 0, "empty_rule")
        .when(count > MAX_RULES, "too_many")
        .when(F.max(length) > MAX_RULE_LENGTH, "too_long")
        .otherwise("ok")
    )
    return rules.groupBy("account_id").agg(
        count.alias("rule_count"),
        F.max(length).alias("longest"),
        outcome.alias("outcome"),
    )


def _find_stale_accounts(
    desired_rules: DataFrame, committed_rules: DataFrame
) -> DataFrame:
    """Return accounts with an uncommitted rule or differing desired and committed rule counts."""
    rule_counts = (
        desired_rules.unionByName(committed_rules, allowMissingColumns=True)
        .groupBy("account_id", "rule_text")
        .agg(F.count("line_no").alias("wanted"), F.count("rule_id").alias("held"))
    )
    is_stale = (F.sum("wanted") != F.sum("held")) | (F.min("held") == 0)
    return (
        rule_counts.groupBy("account_id")
        .agg(is_stale.alias("is_stale"))
        .filter("is_stale")
    )


def plan_sync_actions(rule_lines: DataFrame, committed_rules: DataFrame) -> DataFrame:
    """Return the actions that sync the committed rules with the rule files.

    Up-to-date accounts ``keep`` all their rules. Stale accounts ``delete`` all their rules and
    ``add`` those in their rule file.
    """
    desired_rules = parse_desired_rules(rule_lines)
    stale_accounts = staged(_find_stale_accounts(desired_rules, committed_rules))
    action = F.when(F.col("is_stale"), "delete").otherwise("keep")
    existing_rule_actions = committed_rules.join(
        stale_accounts, "account_id", "left"
    ).withColumn("action", action)

    rules_to_add = desired_rules.join(
        stale_accounts, "account_id", "left_semi"
    ).repartitionByRange(*_FILE_ORDER)
    add_actions = with_row_numbers(
        rules_to_add, "position", _FILE_ORDER, ["account_id"]
    ).withColumns(
        {"action": F.lit("add"), "rule_tag": F.format_string("Rule %d", "position")}
    )
    return existing_rule_actions.unionByName(
        add_actions, allowMissingColumns=True
    ).select("account_id", "action", "rule_id", "line_no", "rule_text", "rule_tag")


def apply_actions(actions: DataFrame) -> DataFrame:
    """Return the rules after applying the actions. New ids exceed all kept and deleted ids."""
    max_rule_id = actions.select(F.coalesce(F.max("rule_id"), F.lit(0))).scalar()
    rules_to_add = actions.filter(actions.action == "add").repartitionByRange(
        *_FILE_ORDER
    )
    numbered_rules = with_row_numbers(rules_to_add, "position", _FILE_ORDER)
    new_rules = numbered_rules.withColumn(
        "rule_id", max_rule_id + numbered_rules.position + 1
    ).drop("position")
    rules = actions.filter(actions.action == "keep").unionByName(new_rules)
    return rules.select("rule_id", "account_id", "rule_text", "rule_tag")


def get_rule_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the synced rule table. Each change adds a version; earlier ones serve as backups."""
    return VersionedTable(
        spark, f"{folder}/committed_rules", SCHEMAS["committed_rules"]
    )


@job
def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every account's rule file against the service's limits before it is committed.

    An account needs one to five rules, none of them blank or longer than 512 characters.
    """
    rule_lines = read_table(spark, data_dir, "rule_lines")
    return validate_rules(rule_lines, read_table(spark, data_dir, "committed_rules"))


@job
def rule_sync_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the rules of each account whose rule file has changed, and return the sync actions.

    The first run starts from ``committed_rules``; later runs start from the table in ``out_dir``.
    """
    table = get_rule_table(spark, resolve_job_folder(spark, "rule_sync", out_dir))
    is_first_run = not table.labels()
    committed_rules = (
        read_table(spark, data_dir, "committed_rules") if is_first_run else table.read()
    )
    actions = staged(
        plan_sync_actions(read_table(spark, data_dir, "rule_lines"), committed_rules)
    )
    if is_first_run or not actions.filter(actions.action != "keep").isEmpty():
        table.replace(apply_actions(actions), "sync")
    return actions
