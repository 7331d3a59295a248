"""Connected components on a long chain, a star and separate links."""

from pitwall.operators.components import connected_components


def test_components_of_chain_star_and_pairs(spark, scratch):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000 + i, 1000) for i in range(200)]
    links = spark.createDataFrame([*chain, *star, (7, 5), (5, 7), (9, 9)], "a bigint, b bigint")
    found = dict(connected_components(links, f"{scratch}/c").collect())
    assert found == {**{i: 100 for i in range(100, 401)}, **{1000 + i: 1000 for i in range(200)}, 5: 5, 7: 5}


def test_no_links_give_no_components(spark, scratch):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), f"{scratch}/c").isEmpty()
