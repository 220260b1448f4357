import datetime as dt
import math
import random

from wakeline.operators import calls as C
from test_rules import T0, row


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(x))


def test_occupancy_of_a_port(spark):
    hour = lambda h: T0.replace(hour=0) + dt.timedelta(hours=h)
    stays = [("1", 2, 5), ("2", 5, 30), ("3", 4, 4), ("1", 20, 26), ("4", 49, 49)]  # made up; T0's day begins at 0
    table = spark.createDataFrame([(m, "A", "X", hour(a), hour(b)) for m, a, b in stays], "mmsi string, port string, country string, arrived_at timestamp, left_at timestamp")
    got = [tuple(r)[2:] for r in C.port_occupancy(table).orderBy("event_date").collect()]
    day = lambda n: (T0 + dt.timedelta(days=n)).date()
    assert got == [(day(0), 3, 2, hour(4), 3 + 19 + 0 + 4.0), (day(1), 2, 2, hour(24), 6 + 2.0), (day(2), 1, 1, hour(49), 0.0)]
