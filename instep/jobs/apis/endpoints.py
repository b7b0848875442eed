"""List endpoints of the recorded APIs and the schemas of their target tables."""

from instep.model import ColumnSpec, TableSpec
from instep.sources.list_api import Endpoint
from instep.sources.pages import PaginationConfig

_NEXT_LINK_PAGING = PaginationConfig(records="values", link="next")
_PAGE_NUMBER_PAGING = PaginationConfig(
    records="items", link="page_count", numbered=True
)

_MONEY_COLUMNS = (
    ColumnSpec("amount", "int64", path="amount_money.amount"),
    ColumnSpec("currency", path="amount_money.currency"),
)

PAYMENTS = Endpoint(
    TableSpec(
        "payments",
        [
            ColumnSpec("payment_id", path="id"),
            ColumnSpec("location_id"),
            ColumnSpec("status"),
            ColumnSpec("created_at"),
            *_MONEY_COLUMNS,
            ColumnSpec("tip", "int64", path="tip_money.amount"),
            ColumnSpec("card_brand", path="card_details.card.card_brand"),
        ],
        key=["payment_id"],
    ),
    scope="merchant_id",
)


def _build_merchant_endpoint(name: str, *extra_columns: ColumnSpec) -> Endpoint:
    common_columns = [
        ColumnSpec("location_id"),
        ColumnSpec("created_at"),
        *_MONEY_COLUMNS,
    ]
    columns = [ColumnSpec("record_id", path="id"), *common_columns, *extra_columns]
    return Endpoint(TableSpec(name, columns, key=["record_id"]), scope="client_id")


MERCHANT_ENDPOINTS = (
    _build_merchant_endpoint("refunds", ColumnSpec("status"), ColumnSpec("payment_id")),
    _build_merchant_endpoint(
        "disputes",
        ColumnSpec("state"),
        ColumnSpec("payment_id", path="disputed_payment.payment_id"),
    ),
    _build_merchant_endpoint("payouts", ColumnSpec("status")),
    _build_merchant_endpoint(
        "bookings",
        ColumnSpec("status"),
        ColumnSpec("start_at", "timestamp"),
        ColumnSpec("all_day", "bool"),
    ),
)

LOCATIONS = Endpoint(
    TableSpec(
        "locations",
        [
            ColumnSpec("location_id", path="id"),
            ColumnSpec("name"),
            ColumnSpec("currency"),
            ColumnSpec("status"),
        ],
        key=["location_id"],
    ),
    scope="merchant_id",
)

INVOICES = Endpoint(
    TableSpec(
        "invoices",
        [
            ColumnSpec("invoice_id", path="id"),
            ColumnSpec("invoice_number"),
            ColumnSpec("title"),
            ColumnSpec("status"),
            ColumnSpec("version", "int64"),
            ColumnSpec("created_at", "timestamp"),
            ColumnSpec("payment_requests", "json"),
        ],
        key=["invoice_id"],
        parent="locations",
    ),
    scope="location_id",
)

WORKSPACES = Endpoint(
    TableSpec(
        "workspaces",
        [
            ColumnSpec("workspace_uuid", path="uuid"),
            ColumnSpec("workspace_name", path="name"),
            ColumnSpec("slug"),
            ColumnSpec("is_private", "bool"),
        ],
        key=["workspace_uuid"],
    ),
    scope="login",
    paging=_NEXT_LINK_PAGING,
)

REPOSITORIES = Endpoint(
    TableSpec(
        "repositories",
        [
            ColumnSpec("repository_uuid", path="uuid"),
            ColumnSpec("full_name"),
            ColumnSpec("language"),
            ColumnSpec("is_private", "bool"),
            ColumnSpec("size_bytes", "int64", path="size"),
            ColumnSpec("created_on", "timestamp"),
            ColumnSpec("main_branch", path="mainbranch.name"),
        ],
        key=["repository_uuid"],
        parent="workspaces",
    ),
    scope="workspace_name",
    paging=_NEXT_LINK_PAGING,
)

FORMS = Endpoint(
    TableSpec(
        "forms",
        [
            ColumnSpec("form_id", path="id"),
            ColumnSpec("form_type", path="type"),
            ColumnSpec("title"),
            ColumnSpec("created_at", "timestamp"),
            ColumnSpec("settings", "json"),
        ],
        key=["form_id"],
    ),
    scope="account_id",
    paging=_PAGE_NUMBER_PAGING,
)
