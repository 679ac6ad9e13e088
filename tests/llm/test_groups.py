"""Connected components of links."""

import pytest

from slabstat.llm.groups import connected
from slabstat.store import Store


@pytest.mark.parametrize(
    "links, found",
    [
        ([(5, 4), (3, 4), (3, 2), (1, 2), (9, 8)], {2: 1, 3: 1, 4: 1, 5: 1, 9: 8}),
        ([(3, 1), (3, 2)], {2: 1, 3: 1}),
        ([(4, 4), (None, 1)], {}),
    ],
)
def test_every_id_gets_the_smallest_it_can_reach(spark, links, found):
    rows = connected(spark.createDataFrame(links, "a long, b long"), Store.for_run(spark, "connected")).collect()
    assert len(rows) == len(found) and {r.id: r.component for r in rows} == found


def test_links_to_the_smallest_id_take_no_step(spark):
    store = Store.for_run(spark, "connected")
    links = [(2, 1), (3, 1), (9, 7)]
    assert sorted(map(tuple, connected(spark.createDataFrame(links, "a long, b long"), store).collect())) == links
    assert len(store._staged) == 1
