"""Header checks compare names exactly, in order, with timestamp optional."""

from strideflow.sources.recordings import header_check

STD = ["timestamp", "back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z", "label"]


def test_header_cases(spark):
    rows = [
        (1, STD),
        (2, STD[1:]),                                            # no timestamp
        (3, ["thigh_x", "thigh_y", "thigh_z", "back_x", "back_y", "back_z", "label",
             "timestamp"]),                                      # another order
        (4, ["sample_index"] + STD),                             # an extra column
        (5, ["timestamp", "Back_x", "back_y", "back_z", "thigh_x", "thigh_y", "thigh_z",
             " label"]),                                         # case and a space count
        (6, None),                                               # never arrived
    ]
    files = spark.createDataFrame(rows, "file_id long, header array<string>")
    got = {r["file_id"]: r for r in header_check(files).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1]["missing"] == [] and got[1]["extra"] == [] and not got[1]["reordered"]
    assert got[1]["usable"] and got[1]["has_timestamp"]
    assert not got[2]["has_timestamp"] and got[2]["usable"] and got[2]["missing"] == []
    assert got[3]["reordered"] and got[3]["usable"]
    assert got[4]["extra"] == ["sample_index"] and not got[4]["reordered"]
    assert got[5]["missing"] == ["back_x", "label"] and got[5]["extra"] == ["Back_x", " label"]
    assert not got[5]["usable"]
