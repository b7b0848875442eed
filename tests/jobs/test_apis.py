"""Check API jobs with no SQL reference against plain Python, and the other jobs' side outputs."""

import re
from datetime import UTC, datetime
from decimal import Decimal
from zoneinfo import ZoneInfo, available_timezones

from instep.jobs import apis
from instep.jobs.datasets import POST_FETCHES
from instep.sources.sheet_cells import FIELD_TYPES
from tests.support import (
    assert_same_rows,
    decode,
    frame,
    landed,
    get_typed_value,
    records,
)

TIME_ZONES = available_timezones()


def read_paginated_records(pages, endpoint, scope):
    records_by_id, seen_tokens, token = {}, set(), ""
    while token not in seen_tokens and (page := pages.get((endpoint, scope, token))):
        seen_tokens.add(token)
        body = decode(page["body"]) if page["http_status"] == 200 else None
        records_by_id |= {
            get_typed_value(r, "id"): r
            for r in get_typed_value(body, endpoint, kind=list) or []
        }
        token = get_typed_value(body, "cursor") or ""
    records_by_id.pop(None, None)
    return records_by_id


def test_sync_location_invoices(spark, data_dir, warehouse):
    recorded_pages = landed(data_dir, "api_pages")
    pages = {(p["endpoint"], p["scope_id"], p["page_token"]): p for p in recorded_pages}
    merchant_ids = {scope for endpoint, scope, _ in pages if endpoint == "locations"}
    locations = {
        (merchant_id, location_id): location
        for merchant_id in merchant_ids
        for location_id, location in read_paginated_records(
            pages, "locations", merchant_id
        ).items()
    }

    result_df = apis.sync_location_invoices(spark, data_dir, warehouse.folder.uri)

    stored_rows = records(warehouse.read("locations"))
    row_ids = {
        (row["merchant_id"], row["location_id"]): row["_row_id"] for row in stored_rows
    }
    assert set(row_ids) == set(locations)
    assert len(set(row_ids.values())) == len(stored_rows)
    expected = [
        (
            *key,
            invoice_id,
            get_typed_value(location, "name"),
            get_typed_value(invoice, "invoice_number"),
        )
        + (
            get_typed_value(invoice, "status"),
            get_typed_value(invoice, "version", kind=int),
            row_ids[key],
        )
        for key, location in locations.items()
        for invoice_id, invoice in read_paginated_records(
            pages, "invoices", key[1]
        ).items()
    ]
    assert_same_rows(result_df, expected)


def test_reports_pagination_errors_and_quarantines_invalid_records(
    spark, built_dir, warehouse
):
    apis.sync_payments(spark, built_dir, warehouse.folder.uri)

    assert_same_rows(
        warehouse.read("list_errors").select("scope_id", "ending", "pages"),
        [
            ("loop", "loop", 2),
            ("absent", "absent", 1),
            ("no start", "absent", 0),
            ("failed", "http_error", 1),
            ("cut", "bad_body", 0),
        ],
    )
    rejected_df = warehouse.read("records_quarantine").select("scope_id", "record")
    assert_same_rows(rejected_df, [("whole", '{"id":2}'), ("whole", "null")])


def test_ids_skipped_by_start_time_are_never_loaded(spark, tmp_path):
    months = [(2021, 6), (2022, 2), (2022, 5), (2022, 8), (2023, 2)]
    bodies = (
        f'{{"time":{datetime(*month, 1, tzinfo=UTC).timestamp():.0f}}}'
        for month in months
    )
    responses_df = frame(
        spark, POST_FETCHES.ddl, [(n, 1, 200, b) for n, b in enumerate(bodies, 1)]
    )
    responses_df.write.parquet(str(tmp_path / "post_fetches.parquet"))

    loaded_df = apis.sync_posts_from_start_time(spark, str(tmp_path))

    assert_same_rows(loaded_df.select("post_id", "run_no"), [(2, 1), (5, 3)])


def iter_sheet_cells(data_dir):
    """Yield (record ID, field, field type, cell) for each field of every parseable record."""
    for record in {
        r["record_id"]: r for r in landed(data_dir, "sheet_records")
    }.values():
        cells = decode(record["cells"])
        for field in landed(data_dir, "sheet_fields"):
            if isinstance(cells, dict) and field["sheet_id"] == record["sheet_id"]:
                field_type = field["result_type"] or field["field_type"]
                yield record["record_id"], field, field_type, cells.get(
                    field["field_name"]
                )


def convert_cell(field, field_type, cell):
    if field_type == "checkbox":
        return "bool_value", get_typed_value(cell, kind=bool)
    if field_type == "autoNumber" or (
        field_type == "number" and field["decimals"] == 0
    ):
        min_value = 0 if field_type == "autoNumber" else -(2**63)
        return "int_value", (
            cell
            if type(cell) is int and min_value <= cell < min_value + 2**64
            else None
        )
    if field_type in ("number", "percent", "duration"):
        return "float_value", float(cell) if type(cell) in (int, Decimal) else None
    if field_type not in FIELD_TYPES["json"]:
        return "text_value", get_typed_value(cell)
    units = {
        "currency": {"symbol": field["symbol"]},
        "rating": {"max": field["max_rating"]},
    }
    has_unit = field_type in units and cell is not None
    return "json_value", units[field_type] | {"value": cell} if has_unit else cell


def test_normalize_sheet_cells(spark, data_dir):
    expected = {}
    for record_id, field, field_type, cell in iter_sheet_cells(data_dir):
        if field_type not in ("date", "dateTime"):
            name, value = convert_cell(field, field_type, cell)
            expected[record_id, field["field_id"]] = (
                {} if value is None else {name: value}
            )

    rows = records(apis.normalize_sheet_cells(spark, data_dir))

    assert len(rows) == len(expected)
    for row in rows:
        key = (row.pop("record_id"), row.pop("field_id"))
        filled = row.pop("filled")
        values = {name: value for name, value in row.items() if value is not None}
        if "json_value" in values:
            values["json_value"] = decode(values["json_value"])
        assert (filled, values) == (bool(expected[key]), expected[key])


def cell_time(field, field_type, text):
    slash_format = {"M/D/YYYY": "%m/%d/%Y", "D/M/YYYY": "%d/%m/%Y"}.get(
        field["date_layout"]
    )
    fmt, pattern = (
        (slash_format, r"\d\d?/\d\d?/\d{4}")
        if slash_format
        else ("%Y-%m-%d", r"[\d-]{10}")
    )
    zone = UTC
    if field_type == "dateTime":
        is_twelve_hour = field["time_layout"] == "h:mma"
        fmt += " %I:%M%p" if is_twelve_hour else " %H:%M"
        pattern += r" \d\d?:\d\d[ap]m" if is_twelve_hour else r" \d\d:\d\d"
        zone = ZoneInfo(field["zone_name"]) if field["zone_name"] in TIME_ZONES else UTC
    try:
        local_time = datetime.strptime(
            text if re.fullmatch(pattern, text or "") else "", fmt
        )
    except ValueError:
        return None
    return local_time.replace(tzinfo=zone).astimezone(UTC)


def test_normalize_sheet_dates(spark, data_dir):
    expected = [
        (
            record_id,
            field["field_id"],
            get_typed_value(cell),
            cell_time(field, field_type, get_typed_value(cell)),
        )
        for record_id, field, field_type, cell in iter_sheet_cells(data_dir)
        if field_type in ("date", "dateTime")
    ]
    assert_same_rows(apis.normalize_sheet_dates(spark, data_dir), expected)


def test_syncs_each_sheet_to_a_typed_table(spark, built_dir, warehouse):
    apis.sync_sheet_tables(spark, built_dir, warehouse.folder.uri)

    units_table = warehouse.table("appx__my_base__unit_list")
    column_types = {
        column.name: column.data_type for column in units_table.spec.columns
    }
    assert column_types["http_status_v2_code"] == "int64"
    assert column_types["weight_kg_f1"] == column_types["weight_kg_f2"] == "float64"
    first_record = units_table.where("record_id = 'rec0'").select(
        "no", "done", "größe_s_price"
    )
    assert_same_rows(first_record, [(0, None, '{"symbol":null,"value":0}')])
    assert warehouse.read("appx__my_base__empty").isEmpty()
    reason_counts_df = (
        warehouse.read("sheet_records_quarantine").groupBy("_reason").count()
    )
    assert_same_rows(
        reason_counts_df, [("unknown sheet", 1), ("cells are no JSON object", 10)]
    )
