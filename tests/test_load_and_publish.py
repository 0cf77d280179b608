"""From delivered files to published reports. All file contents are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans.refresh import load_and_publish, published_version, read_published

TRACKED = "date,marketing_source,operator,country,countryCode,raw_earnings,visits,signups\n"
DEALS = "marketing_source,deal,comments\nDefault,D,total commision= {}\n"


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_a_first_delivery_then_a_correction_with_new_deals(spark, tmp_path):
    inbox = tmp_path / "in"
    places = str(inbox), str(tmp_path / "warehouse"), str(tmp_path / "published")

    def report():
        return [(r.date, r.marketing_source, r.sol_1_commission) for r in load_and_publish(spark, *places).collect()]

    _write(inbox / "tracked/2024-05-02_x.csv", TRACKED + "2024-05-02,KITE-1,Opal,US,USA,40,3,1\n")
    _write(inbox / "deals.csv", DEALS.format("raw_earnings"))
    day = dt.date(2024, 5, 2)
    assert report() == [(day, "KITE-1", 40)]

    _write(inbox / "tracked/2024-05-02_x.csv", TRACKED + "2024-05-02,KITE-1,Opal,US,USA,55,3,1\n2024-05-02,REED-2,Opal,US,USA,6,1,0\n")
    _write(inbox / "deals.csv", DEALS.format("raw_earnings + clicks*10"))
    _write(inbox / "clicks/2024-05-02_x.csv", "date,brand,clicks\n2024-05-02,b-kite,2\n")
    _write(inbox / "brand_map.csv", "brand,marketing_source\nb-kite,KITE-1\n")
    assert sorted(report())[0] == (day, "KITE-1", 75)
    version = published_version(spark, places[2])
    assert len(report()) == 2 and published_version(spark, places[2]) == version  # nothing new: nothing changes

    _write(inbox / "tracked/2024-05-03_x.csv", TRACKED + "2024-05-03,KITE-1,Opal,US,USA,many,3,1\n")
    with pytest.raises(Exception, match="malformed"):
        report()
    assert published_version(spark, places[2]) == version
    assert read_published(spark, places[2], "total_commission_by_source").count() == 2
