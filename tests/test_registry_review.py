"""Registry changes and suggestions on small made-up school tables."""

from rollcall.plans import registry_review

SCHOOLS = "year int, school_id long, county string, locality string, village string, environment string, school_type string, name string"


def school(year, code, name="A", county="AB"):
    return (year, code, county, "X", "X", "URBAN", "scoala", name)


def changes(spark, schools, mapping):
    table = spark.createDataFrame(schools, SCHOOLS)
    renamed = spark.createDataFrame(mapping, "year int, old_id long, new_id long")
    return sorted(tuple(r)[1:] for r in registry_review.registry_changes(table, renamed).collect())


def test_each_kind_of_change(spark):
    before = [school(2022, 1), school(2022, 2, "B"), school(2022, 3), school(2022, 4, None)]
    after = [school(2024, 1), school(2024, 20, "C"), school(2024, 4, None, "CJ"), school(2024, 5)]
    assert changes(spark, before + after, [(2024, 2, 20), (2022, 1, 9)]) == [
        (3, "closed", None, None), (4, "county", "AB", "CJ"), (5, "opened", None, None),
        (20, "name", "B", "C"), (20, "school_id", "2", "20")]


def test_several_schools_under_one_code(spark):
    before = [school(2023, code, str(code)) for code in (1, 2, 7, 8, 9)]
    after = [school(2024, 7, "7"), school(2024, 30, "8")]
    # 7 keeps its code before 1 and 2; of 8 and 9, the least code goes on as 30.
    assert changes(spark, before + after, [(2024, 1, 7), (2024, 2, 7), (2024, 9, 30), (2024, 8, 30)]) == [
        (1, "closed", None, None), (2, "closed", None, None), (9, "closed", None, None), (30, "school_id", "8", "30")]


def test_first_edition_has_no_changes(spark):
    assert changes(spark, [school(2024, 1)], []) == []
