"""Schemas for the landing tables and the store's fundamentals and prices tables."""

_RESPONSE_SCHEMA = "request_id bigint, snapshot_id bigint, symbol string, fetched_at timestamp, payload string"
_PRICE_LOG_SCHEMA = "symbol string, sector string, trade_date date, close_price double, recorded_at timestamp"
_FUNDAMENTALS_ARCHIVE_SCHEMA = (
    "record_id bigint, symbol string, as_of date, market_cap double, "
    "book_value_per_share double, shares_outstanding double"
)

LANDING_SCHEMAS = {
    "asset_universe": "symbol string, sector string",
    "refresh_runs": "snapshot_id bigint, started_at timestamp, finished_at timestamp",
    "fundamentals_payloads": _RESPONSE_SCHEMA,
    "price_payloads": _RESPONSE_SCHEMA,
    "stock_prices": _PRICE_LOG_SCHEMA,
    "stored_fundamentals": _FUNDAMENTALS_ARCHIVE_SCHEMA,
    "unadjusted_prices": _PRICE_LOG_SCHEMA,
    "unadjusted_fundamentals": _FUNDAMENTALS_ARCHIVE_SCHEMA,
    "wide_price_lines": "file_id bigint, line_no int, sector string, line_text string",
    "index_prices": "symbol string, trade_date date, close_price double",
    "bill_rates": (
        "rate_date date, rate_4wk double, rate_13wk double, rate_26wk double, rate_52wk double"
    ),
    "investor_accounts": "account_id bigint, amount double, n_stocks int, sector string",
    "account_holdings": "lot_id bigint, account_id bigint, symbol string, shares bigint",
}

STORE_FUNDAMENTALS_SCHEMA = (
    "symbol string, market_cap double, book_value_per_share double, shares_outstanding double, "
    "equity double, book_to_market double, snapshot_id bigint"
)
STORE_PRICES_SCHEMA = "sector string, symbol string, trade_date date, close_price double, snapshot_id bigint"
