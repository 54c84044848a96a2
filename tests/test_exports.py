"""Register files in several layouts, written byte by byte. All names are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from rolespan.sources.exports import HeaderError, load_register_files

AT = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
HEADER = "name;party;canton;elected;retired;sex;first_day;recorded_at"


def write(folder, name: str, *lines: str) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes("\n".join(["﻿" + lines[0], *lines[1:], ""]).encode())


def test_columns_are_found_by_name_in_every_file(spark, tmp_path):
    stamp = "2025-03-01T12:00:00.123456"
    write(tmp_path, "a.csv", HEADER, f' Berg, Ilka ;Blue;N;1.1.1990;;W;1.1.1990;{stamp}', f';"";;1.1.1990;;;1.1.1990;{stamp}')
    turned = ";".join(["remark", *reversed(HEADER.split(";")), "remark"])
    row = f'x;{stamp};2.2.1992;M;;2.2.1992;"S;1";"The ""Greens""";"Falk,\r\n\nOren";y'
    write(tmp_path, "later/b.csv", turned, row, row)
    write(tmp_path, "later/c.csv", turned)  # a header alone
    found = sorted((tuple(r) for r in load_register_files(spark, str(tmp_path)).collect()), key=str)
    falk = ("Falk,\r\n\nOren", 'The "Greens"', "S;1", "2.2.1992", None, "M", "2.2.1992", AT)
    assert found == sorted(
        [
            (" Berg, Ilka ", "Blue", "N", "1.1.1990", None, "W", "1.1.1990", AT),
            (None, None, None, "1.1.1990", None, None, "1.1.1990", AT),
            falk,
            falk,
        ],
        key=str,
    )


def test_a_file_without_a_column_is_rejected(spark, tmp_path):
    write(tmp_path, "a.csv", HEADER)
    write(tmp_path, "b.csv", HEADER.replace("retired;", ""), "x;y;z;1.1.1990;W;1.1.1990;2025-03-01T12:00:00")
    with pytest.raises(HeaderError, match="b.csv.*retired"):
        load_register_files(spark, str(tmp_path))
