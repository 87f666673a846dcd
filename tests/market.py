"""Small synthetic market dataset with realistic data quality issues for end-to-end job tests."""

import random
from pathlib import Path

from tests.building import month_end, raw_table, write_inputs

FIRST_YEAR, LAST_YEAR = 1992, 2003
N_STOCKS, N_FACTORS = 12, 30

STOCK_HEADERS = (
    "permno,mthcaldt,mthret,sprtrn,mthprc,hdrcusip,"
    "cusip,ticker,tradingsymbol,permco,siccd,naics,mthcap,securitynm"
)
REPORT_HEADERS = (
    "cusip,data_date,atq,ltq,niq,fqtr,gvkey,tic,conm,fyearq,indfmt,curcdq,ceqq,cheq,dlttq,sale_q,"
    "cogs_q,epspxq,cshoq,capxy,xrdq,gdwlq,spiq,rcpq,uaptq,tiiq,bus_desc"
)
FACTOR_HEADERS = "factor,mthcaldt,ret,n_stocks,market,weighting"

_MONTH_ENDS = [
    month_end(i + 1, FIRST_YEAR) for i in range(12 * (LAST_YEAR - FIRST_YEAR + 1))
]


def write_market(input_dir: Path) -> str:
    """Write the stock, report and factor tables to a job input directory."""
    rng = random.Random(11)
    tables = {
        "stock_monthly": (STOCK_HEADERS, _generate_stocks(rng)),
        "firm_reports": (REPORT_HEADERS, _generate_reports(rng)),
        "factor_monthly": (FACTOR_HEADERS, _generate_factors(rng)),
    }
    return write_inputs(
        input_dir,
        **{name: _corrupt_rows(rng, *table) for name, table in tables.items()},
    )


def _generate_stocks(rng):
    """Yield monthly stock rows.

    Stock 0 has zero returns, stock 1 is often below the minimum price, and stock 2 has a
    single 6,000% outlier return.
    """
    for day in _MONTH_ENDS:
        market_return = rng.gauss(0.005, 0.04)
        for stock in range(N_STOCKS):
            stock_return = 0.0 if stock == 0 else market_return + rng.gauss(0, 0.08)
            stock_return = (
                60.0 if (stock, day) == (2, _MONTH_ENDS[50]) else stock_return
            )
            price = rng.choice([1, -20]) if stock == 1 else 20
            yield [
                stock,
                day.replace(day=28),
                stock_return,
                market_return,
                price,
                f"CODE{stock:04d}",
            ]


def _generate_reports(rng):
    """Yield quarterly reports for all but the last stock, some with non-positive assets."""
    for stock in range(N_STOCKS - 1):
        for day in _MONTH_ENDS[2::3]:
            assets = rng.choice([0, -5] + [100] * 30)
            liabilities = rng.uniform(20, 90)
            income = rng.gauss(1, 2)
            yield [
                f"CODE{stock:04d}7",
                f"{day:%d/%m/%Y}",
                assets,
                liabilities,
                income,
                day.month // 3,
            ]


def _generate_factors(rng):
    """Yield returns for eight correlated factor groups, a constant factor and a short-lived one."""
    for day in _MONTH_ENDS:
        group_returns = [rng.gauss(0, 0.01 * scale) for scale in range(1, 9)]
        for factor in range(N_FACTORS):
            yield [
                f"Factor {factor}",
                day,
                group_returns[factor % 8] + rng.gauss(0, 0.005),
            ]
        yield ["constant", day, 0.1]
        if day in _MONTH_ENDS[20:26]:
            yield ["brief", day, rng.random()]


def _corrupt_rows(rng, headers, rows):
    """Randomly drop, corrupt and duplicate rows, padding the remaining columns with nulls."""
    dirty_rows = []
    for row in rows:
        if rng.random() < 0.01:
            row[rng.randrange(len(row))] = rng.choice([None, "", "NA", " ", "1e999"])
        padded = row + [None] * (headers.count(",") + 1 - len(row))
        dirty_rows += [padded] * rng.choices([0, 1, 3], [1, 190, 9])[0]
    rng.shuffle(dirty_rows)
    return raw_table(headers, dirty_rows)
