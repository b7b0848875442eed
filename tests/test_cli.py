"""CLI tests that run against the hand-written fixture tables."""

import json

import pytest

from instep.cli import main
from instep.sinks.warehouse import Warehouse
from tests.support import records


def test_migrate_then_sync_with_steps_and_shards(spark, built_dir, tmp_path, capsys):
    steps_path = tmp_path / "steps.json"
    steps_path.write_text(
        json.dumps([{"kind": "obfuscate_columns", "columns": ["user_name"]}])
    )
    options = [
        "--source",
        built_dir,
        "--destination",
        str(tmp_path),
        "--tables",
        "cloud_users",
    ]

    main(["migrate", *options, "--dependents"])
    assert capsys.readouterr().out == "cloud_mfa_devices: create\ncloud_users: create\n"
    main(["sync", *options, "--steps", str(steps_path), "--shard", "1/1", "--deletes"])

    users = records(Warehouse(spark, str(tmp_path)).read("cloud_users"))
    assert users and all(user["user_name"].startswith("Redacted") for user in users)
    assert all(user["_source_name"].endswith("_1_1") for user in users)


def test_sync_to_plain_files(built_dir, tmp_path):
    options = [
        "--source",
        built_dir,
        "--destination",
        str(tmp_path),
        "--tables",
        "dns_*",
    ]

    main(["sync", *options, "--format", "csv.gz", "--layout", "{{TABLE}}/{{YEAR}}"])

    assert list((tmp_path / "dns_zones" / "2024").glob("*.csv.gz"))


def test_run_writes_job_result(spark, built_dir, tmp_path):
    main(
        [
            "run",
            "oldest_instances",
            "--source",
            built_dir,
            "--result",
            str(tmp_path / "result"),
        ]
    )

    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_unsafe_migration_reports_error_unless_forced(built_dir, tmp_path, capsys):
    migrate_args = [
        "migrate",
        "--source",
        built_dir,
        "--destination",
        str(tmp_path),
        "--tables",
        "dns*",
    ]
    main(migrate_args)

    with pytest.raises(
        SystemExit, match="dns_zones: column arn enters or leaves the key"
    ):
        main([*migrate_args, "--write-mode", "append"])
    main([*migrate_args, "--write-mode", "append", "--force"])

    assert capsys.readouterr().out.endswith("dns_zones: recreate\n")


def test_invalid_shard_reports_error(capsys):
    with pytest.raises(SystemExit):
        main(["sync", "--source", "a", "--destination", "b", "--shard", "5/4"])

    assert "shard 5 is not one of 1 to 4" in capsys.readouterr().err
