"""Manifest parsing and both routing modes.

The session is invented for these tests, one section for each rule.
"""

import pytest

from voxelmill.sources import manifest

FOLDER = "/scope/evening"


def lines_of(spark, text, end=""):
    rows = [(f"{FOLDER}/metadata.txt", n, line + end) for n, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "manifest_path string, line_no int, line string")


def files_of(spark, *ids):
    return spark.createDataFrame(
        [(f"{FOLDER}/{i}.nd2", 1, None) for i in ids], "path string, file_size long, modified_at timestamp")


def pairs(spark, text, end=""):
    return {(r.parent, r.child) for r in manifest.read_manifest(lines_of(spark, text, end)).collect()}


@pytest.mark.parametrize("end", ["", "\r", " \t"])
def test_labels_and_white_space(spark, end):
    text = '  "2031-07-04-20" :\n\t{\nhead="2031-07-04-21"\n tail\t=  "2031-07-04-22"\n}'
    assert pairs(spark, text, end) == {("2031-07-04-20", "2031-07-04-21"), ("2031-07-04-20", "2031-07-04-22")}


def test_sections_without_children_are_kept(spark):
    text = '"2031-07-04-30":\n{\nspare = ""\n}\n"2031-07-04-31":\n{\n}'
    assert pairs(spark, text) == {("2031-07-04-30", None), ("2031-07-04-31", None)}


def test_file_driven_routing_takes_every_file(spark):
    rows = manifest.read_manifest(lines_of(spark, '"2031-07-04-40":\n{\nhead = "2031-07-04-41"\n}'))
    routed = manifest.route_recordings(files_of(spark, "2031-07-04-41", "2031-07-04-48"), rows).collect()
    assert {r.recording: r.output_dir for r in routed} == {
        "2031-07-04-41": "/out/2031-07-04-40_output/neuropal/2031-07-04-41",
        "2031-07-04-48": "/out/2031-07-04-48_output",
    }


def test_manifest_driven_routing_skips_missing_primaries_with_their_children(spark):
    text = '"2031-07-04-50":\n{\nhead = "2031-07-04-52"\n}\n"2031-07-04-51":\n{\nhead = "2031-07-04-53"\ntail = "2031-07-04-54"\n}'
    rows = manifest.read_manifest(lines_of(spark, text))
    files = files_of(spark, "2031-07-04-51", "2031-07-04-52", "2031-07-04-53", "2031-07-04-59")
    assert {r.output_dir for r in manifest.route_from_manifest(files, rows).collect()} == {
        "/out/2031-07-04-51_output", "/out/2031-07-04-51_output/neuropal/2031-07-04-53"}
    assert {(r.id, r.role) for r in manifest.missing_children(files, rows).collect()} == {
        ("2031-07-04-50", "primary"), ("2031-07-04-54", "child")}
    assert [r.recording for r in manifest.unlisted_files(files, rows).collect()] == ["2031-07-04-59"]


def test_a_primary_with_an_empty_section_beside_a_full_one_has_children(spark):
    text = '"2031-07-04-60":\n{\n}\n"2031-07-04-60":\n{\nhead = "2031-07-04-61"\n}\n"2031-07-04-62":\n"2031-07-04-62":'
    rows = manifest.read_manifest(lines_of(spark, text)).collect()
    assert sorted((r.line_no, r.parent, r.child) for r in rows) == [
        (6, "2031-07-04-60", "2031-07-04-61"), (8, "2031-07-04-62", None)]
