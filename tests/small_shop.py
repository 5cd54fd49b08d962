"""A sample input dataset small enough to verify by hand. All users and orders are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

from starcart.sinks.output import OutputFolder
from tests.support import row_multiset, make_order

USERS_CSV = "user_id,email,created_at,country\nann,ann@x.test,2024-01-15,NA\nbob,,soon,\ncy,cy@x.test,2024-02-01,US\n"
PRODUCTS_CSV = "sku,name,category,price\nkettle,Kettle,Kitchen,10.50\nmug,,,on request\nlamp,Lamp,Lighting,30\n"

DOCUMENTS = [
    make_order("o1", "2025-03-01T10:00:00Z"),
    make_order("o1", "2025-03-01T10:00:00Z"),
    make_order("o2", "2025-03-01T11:00:00Z", user_id="cy"),
    make_order(
        "o2",
        "2025-03-02T00:00:00Z",
        user_id="bob",
        amount=None,
        currency="EUR",
        items=[{"sku": "mug", "qty": 3, "price": 2.5}, {"sku": "pan", "qty": 1}],
        metadata={"promo": "SPRING"},
    ),
    make_order("o3", "2025-03-03T23:59:59Z"),
    make_order(
        "o4", "2025-03-04T08:00:00Z", user_id="dee", items=[{"qty": 1, "price": 4}]
    ),
    make_order("o5", None),
    make_order("o6", "2025-03-01T12:00:00Z", items=[]),
]


def write_input_files(input_dir: Path, documents: list[dict] = DOCUMENTS) -> str:
    input_dir.mkdir(exist_ok=True)
    (input_dir / "orders.json").write_text(json.dumps(documents, indent=2))
    (input_dir / "users.csv").write_text(USERS_CSV)
    (input_dir / "products.csv").write_text(PRODUCTS_CSV)
    return str(input_dir)


def read_output_snapshot(output: OutputFolder) -> dict:
    """Return the curated table rows and the last processed date, for comparing two output folders."""
    return {
        name: row_multiset(table.read())
        for name, table in output.curated.tables.items()
    } | {"state": output.state.date()}
