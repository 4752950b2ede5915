"""A hand-made raw log that exercises every edge of cleaning and sessionizing.

The rows are made up for the tests. 1706742000000 is 2024-01-31 23:00:00 UTC, so the rows cross
a day and a month boundary.
"""

EDGE_ROWS = [
    # timestamp, visitorid, event, itemid, transactionid
    ("1706742000000", "1", "view", "10", None),
    ("1706742060000", "1", "AddToCart", "10", None),
    ("1706743860000", "1", "transaction", "10", "t1"),  # exactly 1,800 s later: same session
    ("1706745661000", "1", "view", "20", None),  # 1,801 s later: new session
    ("1706742000000", "2", "view", "10", None),  # a visitor with one event
    ("1706742100000", "3", "addtocart", "20", None),  # two simultaneous first events
    ("1706742100000", "3", "view", "20", None),
    ("1706742000000", "4", "view", "30", None),
    ("1706745000100", "4", "view", "30", None),
    ("1706746800900", "4", "transaction", "20", "t2"),  # 1,800.8 s counts as 1,800; crosses midnight
    ("1706749200000", "5", "search", None, None),  # unknown type; February cohort
    ("1706749210000", "5", "transaction", "10", "t3"),  # purchase without a view
    ("1706749210000", "5", "transaction", "10", "t3"),  # exact duplicate, kept
    ("1706749220000", "5", "transaction", None, "t4"),  # NULL item
    (None, "6", "view", "10", None),  # missing timestamp
    ("1706742000000", None, "view", "10", None),  # missing visitor
    ("1706742000000", "6", None, "10", None),  # missing event
    ("oops", "7", "view", "10", None),  # unparsable timestamp
]

RAW_DDL = "timestamp string, visitorid string, event string, itemid string, transactionid string"


def edge_raw(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, RAW_DDL)
