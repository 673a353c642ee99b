"""Visits of users over made-up events."""

import datetime
import json

from topic_rows import messages

from tributary.plans.sessions import FollowVisits

START = datetime.datetime(2024, 3, 1, 23, 0)


def event(user, minutes, kind="browse", product=0):
    time = (START + datetime.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return json.dumps({"userID": user, "eventTime": time, "eventType": kind, "productID": product})


def test_late_events_join_visits_and_repeats_change_nothing(spark, work):
    topic, job = f"{work}/topic", f"{work}/job"

    def arrive(rows):
        messages(spark, rows).coalesce(1).write.mode("append").parquet(topic)
        found = FollowVisits(spark, topic, job).run_available().read().collect()
        minutes = lambda time: int((time - START).total_seconds() / 60)
        return sorted((r.userID, minutes(r.session_start), minutes(r.session_end), r.events, r.products, r.bought) for r in found)

    first = [(1, event("a", 0, product=5)), (2, event("a", 30, "BUY", 6)), (3, event("a", 90, product=5)), (4, event("b", 61)), (5, "{"), (6, event(None, 1))]
    visits = [("a", 0, 30, 2, 2, True), ("a", 90, 90, 1, 1, False), ("b", 61, 61, 1, 0, False)]
    assert arrive(first) == visits
    assert arrive(first[:3]) == visits
    # A late event past midnight closes the pause between the two visits.
    assert arrive([(7, event("a", 60, None, 7))]) == [("a", 0, 90, 4, 3, True), ("b", 61, 61, 1, 0, False)]
