"""Award files whose headers differ; all rows are made up for the test."""

import datetime as dt
import json
from pathlib import Path

import pytest

from cadenza.plans.awards import load_award_files

HEADER = "year,title,published_at,updated_at,category,nominee,artist,workers,img,winner"
TIME = "2019-02-01T10:00:00-08:00"


def _files(folder, **texts):
    for name, text in texts.items():
        (folder / name).parent.mkdir(exist_ok=True, parents=True)
        (folder / name).with_suffix(".csv").write_text(text, encoding="utf-8")


def _json(folder):
    return [json.loads(line) for f in sorted(Path(folder).glob("*.json")) for line in f.read_text().splitlines()]


def test_columns_are_read_by_name_and_the_unreadable_is_set_aside(spark, tmp_path):
    landed = tmp_path / "landed"
    backwards = ",".join(reversed(HEADER.split(",")))
    _files(
        landed,
        a=f'{HEADER}\n2001,"A ""B"", C",{TIME},,Best,Song,Ana,"x, y;\nz",NULL,true\n2001,T,{TIME},,Best,Song,Ana,w,i,true\n2001,T,{TIME},,Best,Song,Ana,w,i,true\n',
        b=f"extra,{backwards}\n1,false,i,w,Bo,Song,Best,2019-02-01T10:00:00+01:00,{TIME},T,2003\n",
        c=f"{HEADER}\n2004,T,2019-02-01 10:00:00-08:00,{TIME},k,n,a,w,i,true\n2004,T,2019-02-30T10:00:00-08:00,{TIME},k,n,a,w,i,true\nx,T,N/A,{TIME},k,n,a,w,i,true\n",
        d=HEADER.replace("workers,", "").replace("title", "Title") + "\n2010,T,,,k,n,a,i,true\n",
        e="",
        f=f"{HEADER}\n",
    )
    rows = load_award_files(spark, str(landed), str(tmp_path / "aside")).collect()
    utc = lambda h: dt.datetime(2019, 2, 1, h)
    found = sorted((r.year, r.title, r.published_at, r.updated_at, r.artist, r.workers, r.img, r.winner) for r in rows)
    local = lambda t: None if t is None else dt.datetime.fromtimestamp(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert found == [
        (2001, 'A "B", C', local(utc(18)), None, "Ana", "x, y;\nz", None, True), *[(2001, "T", local(utc(18)), None, "Ana", "w", "i", True)] * 2,
        (2003, "T", local(utc(18)), local(utc(9)), "Bo", "w", "i", False),
    ]
    assert {Path(r["source_file"]).name: r["missing"] for r in _json(tmp_path / "aside" / "files")} == {"d.csv": ["title", "workers"], "e.csv": HEADER.split(",")}
    assert sorted(map(tuple, (r["unreadable"] for r in _json(tmp_path / "aside" / "rows")))) == [("published_at",), ("published_at",), ("year",)]


@pytest.mark.parametrize("exists", [True, False])
def test_no_files_at_all_is_an_error(spark, tmp_path, exists):
    if exists:
        (tmp_path / "landed").mkdir()
    with pytest.raises(ValueError, match="no CSV files"):
        load_award_files(spark, str(tmp_path / "landed"), str(tmp_path / "aside"))
