"""A small hand-made set of dirty extracts run through the whole integration.

All values are invented for the test.  The extracts have padded and
mixed-case keys, a national total, subtotal rows, a status-less row, two
non-data header lines, another period, a withheld count and an unmapped
spelling.
"""

import os
import tempfile

import pytest

from equimetrics.plans.education import gold_rows, silver_rows
from equimetrics.sources.tables import load_region_extracts

EXTRACTS = {
    "gross_enrolment": "region,apk_sd,apk_smp\n\" Aceh \",108.0,95.0\nbali,103.0,97.0\nDKI Jakarta,102.0,92.0\n"
    "Kep. Riau,105.0,93.0\nJambi,107.0,88.0\nIndonesia,104.0,92.0\n",
    "net_enrolment": "region,apm_sd,apm_smp\nACEH,98.5,88.0\nBali,97.0,86.5\ndki jakarta,98.0,85.0\n"
    "KEP. RIAU,99.0,87.0\nJAMBI,97.5,80.0\nINDONESIA,97.9,81.0\n",
    "primary_schools": "region,schools_sd,teachers_sd,pupils_sd\nACEH,200,2000,25000\nBALI,100,1000,20000\n"
    "DKI JAKARTA,50,800,20000\nKEP. RIAU,40,500,8000\nJambi,80,900,12000\n",
    "junior_schools": "region,schools_smp,teachers_smp,pupils_smp\nACEH,50,1000,10000\nBALI,20,400,8000\n"
    "DKI JAKARTA,25,500,12500\nKEP. RIAU,10,200,3200\nJAMBI,30,450,6000\n",
    "primary_labs": "report_id,region,regency,status_sekolah,total,year,reported_at\n"
    "1,PROV. ACEH,A,Negeri,6,2024,2025-01-01 00:00:00\n2,PROV. ACEH,A,Swasta,4,2024,2025-01-01 00:00:00\n"
    "3,PROV. ACEH,A,Negeri dan Swasta,10,2024,2025-01-01 00:00:00\n4,PROV. ACEH,A,,99,2024,2025-01-01 00:00:00\n"
    "5,PROV. BALI,B,Negeri,8,2024,2025-01-01 00:00:00\n6,PROV. D.K.I. JAKARTA,C,Swasta,10,2023,2024-01-01 00:00:00\n"
    "7,PROV. KEPULAUAN RIAU,D,Negeri,5,2024,2025-01-01 00:00:00\n8,PROV. JAMBI,E,Negeri,3,2024,2025-01-01 00:00:00\n"
    "9,UNMAPPED AREA,F,Negeri,1,2024,2025-01-01 00:00:00\n",
    "junior_labs": "Laboratory report,,,,,,,,,,,\n"
    "Period,Region,Code,Regency,Regency code,Status,Good,Light,Medium,Heavy,Damaged,Total\n"
    "2024,PROV. ACEH,01,Area A,0101,Negeri,15,3,1,1,5,20\n2024,PROV. ACEH,01,Area A,0101,Swasta,5,0,0,0,0,5\n"
    "2024,PROV. ACEH,01,Area A,0101,Negeri dan Swasta,20,3,1,1,5,25\n2023,PROV. ACEH,01,Area A,0101,Negeri,18,0,0,0,0,18\n"
    "2024,PROV. BALI,02,Area B,0201,Negeri,12,3,0,0,3,15\n2024,PROV. BALI,02,Area B,0201,Swasta,-,-,-,-,-,-\n"
    "2024,PROV. D.K.I. JAKARTA,03,Area C,0301,Negeri,25,0,0,0,0,25\n"
    "2024,PROV. KEPULAUAN RIAU,04,Area D,0401,Negeri,4,1,0,0,1,5\n2024,PROV. JAMBI,05,Area E,0501,Negeri,9,0,0,0,0,9\n",
    "region_aliases": "alias,canonical\nPROV. ACEH,ACEH\nPROV. BALI,BALI\nPROV. JAMBI,JAMBI\n"
    "PROV. D.K.I. JAKARTA,DKI JAKARTA\nPROV. KEPULAUAN RIAU,KEP. RIAU\n",
}


@pytest.fixture(scope="module")
def extracts():
    folder = tempfile.mkdtemp(prefix="golden-")
    for name, text in EXTRACTS.items():
        os.makedirs(os.path.join(folder, name))
        with open(os.path.join(folder, name, "part-0.csv"), "w") as f:
            f.write(text)
    return folder


EXPECTED = {
    # region: lab_sd, lab_smp, six ratios in gold order
    "ACEH": (10, 25.0, 80.0, 100.0, 5.0, 50.0, 125.0, 200.0),
    "BALI": (8, 15.0, 50.0, 50.0, 8.0, 75.0, 200.0, 400.0),
    "DKI JAKARTA": (10, 25.0, 40.0, 40.0, 20.0, 100.0, 400.0, 500.0),
    "KEP. RIAU": (5, 5.0, 62.5, 62.5, 12.5, 50.0, 200.0, 320.0),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dirty_extracts_give_expected_gold(spark, extracts, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        gold = gold_rows(load_region_extracts(spark, extracts)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    got = {r["region"]: (r["lab_sd"], r["lab_smp"], *[r[c] for c in list(r.asDict())[13:]]) for r in gold}
    assert len(gold) == 4
    assert got.keys() == EXPECTED.keys()
    for region, values in EXPECTED.items():
        assert got[region] == pytest.approx(values)


def test_silver_keeps_source_measures(spark, extracts):
    silver = {r["region"]: r for r in silver_rows(load_region_extracts(spark, extracts)).collect()}
    assert silver["ACEH"]["apk_sd"] == 108.0
    assert silver["BALI"]["apm_smp"] == 86.5
    assert silver["KEP. RIAU"]["pupils_smp"] == 3200
    assert "JAMBI" not in silver  # the school key 'Jambi' is used as written
    assert "INDONESIA" not in silver
