"""A small synthetic market with known factor exposures and edge cases the model must handle."""

from __future__ import annotations

import numpy as np

from tests.helpers import (
    NAN,
    LandingFolder,
    make_candles_payload,
    day,
    make_fundamentals_payload,
    timestamp_at_minute,
    response,
)

WEEKDAYS = [n for n in range(112) if n % 7 < 5]
RATE_ONLY, NO_RATE, INDEX_ONLY = 30, 45, 60
TRADING_DAYS = [n for n in WEEKDAYS if n not in (RATE_ONLY, INDEX_ONLY)]

# Some tickers collide with the name of a portfolio, index, market, index fund or SQL keyword.
SYMBOLS = [f"S{i:02d}" for i in range(30)]
SYMBOLS[10:17] = ["BG", "NDX", "MARKET", "QQQ", "ALL", "FLAT", "LATE"]

Closes = dict[str, dict[int, float]]


def closes() -> Closes:
    """Return each stock's closes by day number, with leading, interior and trailing gaps."""
    rng = np.random.default_rng(11)
    histories = {}
    for i, symbol in enumerate(SYMBOLS):
        noise = rng.normal(0.0005, 0.004 + 0.001 * i, len(WEEKDAYS))
        prices = (20 + i) * np.cumprod(
            1 + rng.uniform(0.5, 1.5) * _generate_market_returns() + noise
        )
        histories[symbol] = {
            n: float(p) for n, p in zip(WEEKDAYS, prices) if n in TRADING_DAYS
        }
    histories["FLAT"] = dict.fromkeys(TRADING_DAYS, 7.0)
    gaps = {"LATE": range(6), "S00": [20, 21], "S20": [-1], "S21": range(11)}
    for symbol, missing in gaps.items():
        for position in missing:
            del histories[symbol][TRADING_DAYS[position]]
    return histories


def figures() -> dict[str, tuple[float, float, float]]:
    """Return market cap, book value per share and share count, chosen so no portfolio is empty."""
    caps = {symbol: 100.0 * (i + 1) for i, symbol in enumerate(SYMBOLS)}
    ratios = {symbol: 1 + i / 100 for i, symbol in enumerate(SYMBOLS)}
    ratios |= dict(zip(SYMBOLS[:3] + SYMBOLS[-3:], [0.1, 1.145, 9.0, 0.2, 1.155, 8.0]))
    return {
        s: (caps[s], ratios[s] * caps[s] / (i + 1), i + 1.0)
        for i, s in enumerate(SYMBOLS)
    }


def land_indices_and_rates(folder: LandingFolder) -> None:
    rng = np.random.default_rng(12)
    for i, name in enumerate(("^NDX", "^NYA", "^XMI")):
        returns = _generate_market_returns() + rng.normal(0, 0.002, len(WEEKDAYS))
        levels = zip(WEEKDAYS, 1000 * (i + 1) * np.cumprod(1 + returns))
        folder.land(
            "index_prices", [(name, day(n), x) for n, x in levels if n != RATE_ONLY]
        )
    rates = [(day(n), None, None, None, 0.05 + n / 1000) for n in [-3, *WEEKDAYS, 115]]
    folder.land("bill_rates", [rate for rate in rates if rate[0] != day(NO_RATE)])


def land_archive(folder: LandingFolder, histories: Closes | None = None) -> None:
    """Write the market as a price log, adding a superseded and an invalid record for each close."""
    records = [
        (symbol, _get_sector(symbol), day(n), price, timestamp_at_minute(n + delay))
        for symbol, history in (histories or closes()).items()
        for n, close in history.items()
        for price, delay in ((2 * close, 0), (close, 0.1), (NAN, 0.2))
    ]
    folder.land("stock_prices", records)
    rows = [
        (i, symbol, day(0), *values)
        for i, (symbol, values) in enumerate(figures().items())
    ]
    folder.land("stored_fundamentals", rows)


def land_responses(folder: LandingFolder) -> None:
    """Write the same market as the API responses of one completed run."""
    folder.set_runs(finished=[1])
    folder.land("asset_universe", [(symbol, _get_sector(symbol)) for symbol in SYMBOLS])
    folder.land(
        "price_payloads",
        [response(1, s, make_candles_payload(c)) for s, c in closes().items()],
    )
    responses = [
        response(1, s, make_fundamentals_payload(s, *values))
        for s, values in figures().items()
    ]
    folder.land("fundamentals_payloads", responses)


def _generate_market_returns() -> np.ndarray:
    return np.random.default_rng(10).normal(0, 0.006, len(WEEKDAYS))


def _get_sector(symbol: str) -> str:
    return ("Oil/Gas", "Cafés")[SYMBOLS.index(symbol) % 2]
