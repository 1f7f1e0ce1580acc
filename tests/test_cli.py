import json
import shlex

import pytest

from postingmill import cli
from tests.builders import (
    make_delivery,
    make_event,
    july,
    collect_sorted_rows,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the dataset path and returns stdout without spaces."""
    write_dataset(
        tmp_path,
        fetched_postings=[
            make_delivery(1, "a", qualifications="sql-aws"),
            make_delivery(2, "b", 900),
        ],
        arrival_events=[make_event(1, july(20), ["raw/2025-07-20/page_1.json"])],
        skill_rules=[
            {"rule_no": 1, "term": "sql", "category": "Queries", "detail_only": False}
        ],
        skill_categories=[{"category": "Queries", "description": "Asking"}],
    )

    def run_command(command: str) -> str:
        args = [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
        cli.run(spark, cli.build_parser().parse_args(args))
        return capsys.readouterr().out.replace(" ", "")

    land_output = run_command(
        "land --deliveries @/fetched_postings.parquet --zone @/zone"
    )
    assert json.loads(land_output) == {"files_written": 1}
    return run_command


def test_end_to_end_from_landing_to_reports(run):
    assert json.loads(run("load --zone @/zone --store @/store")) == {
        "files_processed": 1,
        "files_set_aside": 0,
        "jobs_inserted": 2,
        "skills_inserted": 3,
    }
    assert "|skill_rows|1|NULL|3|" in run("check --store @/store")
    assert "|placeholder_skill|1|" in run("check --store @/store --audit")
    assert "|1|0|0|" in run(
        "dashboard --store @/store --panels @/panels --today 2025-07-30 --max-salary 500"
    )
    statement = (
        "SELECT min(job_id) FROM jobs WHERE avg_salary > :pay AND date_posted = :day"
    )
    assert "|b|" in run(
        f"sql --store @/store '{statement}' --number pay=100 --date day=2025-07-15"
    )


def test_custom_rules_panel_selection_and_repair(run):
    run("load --zone @/zone --store @/store")
    rule_options = (
        "--rules @/skill_rules.parquet --categories @/skill_categories.parquet"
    )
    options = f"--store @/store --today 2025-07-30 {rule_options}"
    panel_output = run(f"dashboard {options} --panels @/panels --panel category_report")
    assert "|2|Queries|1|1|Asking|sql(1)|" in panel_output
    assert "|Databases|Queries|Asking|1|1|1|" in run(f"rule-impact {options}")
    assert "|unchanged|2|" in run("repair --store @/store")


@pytest.mark.parametrize(
    "command",
    [
        "load --zone @/zone --latest-folder",
        "load-events --zone @/zone --events @/arrival_events.parquet",
        "stream --zone @/zone",
        "upsert --deliveries @/fetched_postings.parquet",
    ],
)
def test_alternative_load_commands_populate_store(run, store, command):
    run(f"{command} --store @/store")
    assert collect_sorted_rows(store.job_skills()) == [
        ("a", "aws"),
        ("a", "sql"),
        ("b", "nan"),
    ]
