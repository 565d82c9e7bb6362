"""The kitchen's monthly report from CSV files, with answers worked out by hand; all rows are made up."""

import datetime as dt
import os

from marketlens.plans.kitchen_report import RESULTS, kitchen_report
from marketlens.sources.storage import Store

FILES = {
    # Columns in another order than declared, quoted commas, and an extra column.
    "customer_orders": '''pizza_id,order_id,customer_id,exclusions,extras,order_time,note
1,10,5,"2, 3",,01/03/2021 12:00:00,x
1,10,5,"2, 3",,01/03/2021 12:00:00,x
2,10,5,null,,01/03/2021 12:00:00,
9,11,6,,,02/03/2021 12:00:00,
2,12,6,,,02/04/2021 12:00:00,
2,13,6,,,02/04/2021 12:00:00,
''',
    "runner_orders": '''order_id,runner_id,pickup_time,distance,duration,cancellation
10,1,01/03/2021 12:10:00,10km,20 mins,
11,1,02/03/2021 12:10:00,,15,null
12,2,null,null,,Customer Cancellation
13,2,02/04/2021 12:30:00,"12,5km",20,
14,2,null,5,20,
''',
    "runner_ratings": '''order_id,customer_id,runner_id,rating,rating_time
10,5,1,4,2021-03-01 14:00:00
10,5,1,4,2021-03-01 14:00:00
11,6,1,,2021-03-02 14:00:00
''',
    "pizza_names": '''pizza_id,pizza_name
1,"Meat, mixed"
2,Green
''',
}


def test_report_from_csv_files(spark, scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w") as file:
            file.write(text)
    store = Store(os.path.join(scratch, "store"))
    for _ in range(2):  # a rerun replaces the stored table
        found = {r.month: tuple(r)[1:] for r in kitchen_report(spark, scratch, store).collect()}
        assert found == {dt.date(2021, 3, 1): (2, 4, 34, 3.0, 31.0, 4.0), None: (1, 0, 0, 1.5, -1.5, None)}
    apart = store.read(spark, "quarantined_deliveries").collect()
    assert [(r.order_id, r.distance, r.unparseable_fields) for r in apart] == [(13, "12,5km", "distance")]
    exported = spark.read.option("header", True).csv(store.export(RESULTS))
    assert exported.count() == 2 and exported.columns[0] == "month"
