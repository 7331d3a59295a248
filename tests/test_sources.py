"""Typed scans of the delivery formats, on files the tests write.

All names, places and values below are made up for the tests.
"""

from __future__ import annotations

import json
import os

from pitwall.sources import DropFolders


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_drop_folders_read_one_drop_or_all(spark, scratch):
    for d, name in (("2024-01-01", "A"), ("2024-02-01", "B")):
        _write(f"{scratch}/{d}/circuits.csv",
               "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
               f"1,r,{name},l,c,0,0,0,u\n")
    src = DropFolders(spark, scratch)
    assert src.drop_dates() == ["2024-01-01", "2024-02-01"]
    assert [r.name for r in src.read("circuits", "2024-02-01").collect()] == ["B"]
    assert sorted((r.file_date, r.name) for r in src.read("circuits").collect()) == [
        ("2024-01-01", "A"), ("2024-02-01", "B")]
    assert src.read("results", "2024-01-01").count() == 0
