"""The stored keyed table on made-up batches: order, repeats and stops don't matter, and few runs are read."""

import random
from strata.streaming import jobs
from tests.support import assert_frames_match, duck
from tests.test_streaming import _feed, _stage

SCHEMA = "k long, v int, a string, b int"


def newest(rows):
    cells = {}
    for k, v, *values in rows:
        for name, value in zip("ab", values):
            if value is not None and (v, value) > cells.get((k, name), (-1, value)):
                cells[k, name] = (v, value)
    return {(k, name, str(value), v) for (k, name), (v, value) in cells.items()}


def test_incident_cells_survive_a_restart(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    parts = _stage(spark, root, "incidents", ["location_description", "incident_id"], 4, str(tmp_path / "staged"))
    places = [str(tmp_path / name) for name in ("src", "store", "checkpoint")]
    for upto in (2, 4, 4):
        _feed(parts, places[0], upto)
        jobs.run_incident_cells(spark, *places)
    assert_frames_match(jobs.incident_cells_table(spark, places[1]), duck(jobs.INCIDENT_CELL_STORE_SQL, root))
