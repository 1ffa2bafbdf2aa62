import json

import pytest

from fleetlens.sources import road_maps


def test_document_gives_both_tables(spark, tmp_path):
    # a made-up map: N3 has no road, two roads join N1 and N2, one leads nowhere
    document = {
        "title": "passed over",
        "nodes": [{"id": "N2", "x": 4, "y": 1.5, "kind": "dock"}, {"id": "N1", "x": 0, "y": 0}, {"id": "N3", "x": 9, "y": 9, "kind": "storage"}],
        "edges": [
            {"id": "e1", "from": "N1", "to": "N2", "capacity": 2, "length": 4.5},
            {"id": "e2", "from": "N1", "to": "N2", "capacity": 1, "length": 7},
            {"id": "e3", "from": "N2", "to": "gone"},
        ],
    }
    path = tmp_path / "map.json"
    path.write_text(json.dumps(document, indent=2))
    nodes, edges = road_maps.read_road_map(spark, str(path))
    assert [tuple(r) for r in nodes.orderBy("seq").collect()] == [
        ("N2", 4.0, 1.5, "dock", 0), ("N1", 0.0, 0.0, None, 1), ("N3", 9.0, 9.0, "storage", 2),
    ]
    assert [tuple(r) for r in edges.orderBy("seq").collect()] == [
        ("e1", "N1", "N2", 2, 4.5, 0), ("e2", "N1", "N2", 1, 7.0, 1), ("e3", "N2", "gone", None, None, 2),
    ]
    both = {r.id: r for r in road_maps.map_elements(nodes, edges).collect()}
    assert len(both) == 6 and both["N3"].element == "node"
    assert tuple(both["e2"].to_position) == (4.0, 1.5) and both["e3"].to_position is None


def test_broken_document_is_an_error(spark, tmp_path):
    path = tmp_path / "map.json"
    path.write_text('{"nodes": [')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        road_maps.read_road_map(spark, str(path))[0].collect()
