"""End-to-end golden test on a tiny invented export, and the variations that must hold."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cytocohort.operators import cohorts, master
from cytocohort.sources import read_export_csv

# Invented trial export used only by these tests.
TINY = """project,subject,condition,age,sex,treatment,response,sample,sample_type,time_from_treatment_start,b_cell,cd8_t_cell,cd4_t_cell,nk_cell,monocyte
prj1,sbj1,melanoma,57,M,miraclib,yes,sample1,PBMC,0,10,20,40,10,20
prj1,sbj1,melanoma,58,F,miraclib,no,sample2,PBMC,7,22,42,82,20,34
prj1,sbj2, melanoma ,,F,miraclib,yes,sample3,PBMC,0,12,22,42,10,14
prj1,sbj2,melanoma,49,F,miraclib,yes,sample4,PBMC,0,13,19,43,10,15
prj2,sbj3,melanoma,44,M,miraclib,no,sample5,PBMC,0,9,25,30,10,26
prj2,sbj3,melanoma,44,M,miraclib,no,sample6,PBMC,14,14,24,31,10,21
prj2,sbj4,melanoma,70,,miraclib,no,sample7,PBMC,0,15,22,32,10,21
prj2,sbj4,melanoma,70,,miraclib,no,sample8,PBMC,,8,23,33,10,26
prj2,sbj4,melanoma,70,,miraclib,no,sample9,WB,0,20,20,20,20,20
prj3,sbj5,melanoma,35,F,miraclib,,sample10,PBMC,0,1,1,1,0,0
prj3,sbj6,healthy,29,M,none,,sample11,PBMC,0,0,0,0,0,0
"""


def write(folder: str, text: str, name: str = "export.csv") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_quoted_project_kept_intact(spark, scratch):
    text = TINY.replace("prj3,sbj6", '"prj ""3"", big",sbj6')
    lines = read_export_csv(spark, write(scratch, text))
    assert lines.filter("subject = 'sbj6'").first().project == 'prj "3", big'
