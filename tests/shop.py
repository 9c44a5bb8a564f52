"""A small shop dataset in CSV format. All names and email addresses are synthetic."""

from __future__ import annotations

from pathlib import Path

CSV_CONTENTS = {
    "users": """\
user_id,email,full_name,signup_date
1,ann@x.example,"Lee, ""Ann""
the elder",2024-03-01T09:00:00
2,bo@x.example, Bo ,2024-03-10T02:30:00.000001
""",
    "products": """\
price,product_id,product_name,category
20.00,1,Pan,Kitchen
4.995,2,Trowel,
""",
    "orders": """\
order_id,user_id,order_date,status,total_amount
1,1,2024-03-02T10:00:00,paid,30.00
2,1,2024-03-02T23:59:59.999999,paid,5.00
3,2,2024-03-11T08:00:00,paid,20.00
4,2,2024-03-12T08:00:00,cancelled,20.00
""",
    "order_items": """\
order_item_id,order_id,product_id,quantity,unit_price
1,1,1,1,20.00
2,1,2,2,5.00
3,3,1,1,20.00
4,4,1,1,20.00
""",
    "events": """\
event_id,user_id,event_type,product_id,event_timestamp
1,1,page_view,,2024-03-02T09:50:00
2,1,add_to_cart,1,2024-03-02T09:55:00
7,1,page_view,1,2024-04-08T12:00:00
""",
}
ROW_COUNTS = [2, 2, 4, 4, 3]


def write_delivery(folder: Path, **extra_lines: str | None) -> str:
    """Write the five CSV files, appending any extra lines per table. Pass `None` to omit a file."""
    folder.mkdir()
    for table, csv_text in CSV_CONTENTS.items():
        if (extra := extra_lines.get(table, "")) is not None:
            (folder / f"{table}.csv").write_text(csv_text + extra)
    return str(folder)


def make_payment_record(transaction_id: str, amount: str = "5.00") -> str:
    return (
        f"Transaction ID: {transaction_id}\nCustomer: Bo\nAmount: {amount}\nStatus: Pending\n"
        "Timestamp: 2024-03-11T08:05:00\n\n"
    )
