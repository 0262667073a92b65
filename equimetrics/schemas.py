"""Declared schemas and names of the regional education study.

The raw extracts are read against these schemas instead of inferring types,
and the silver and gold layers are read back with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from equimetrics.functions.ratios import Ratio

GROSS_ENROLMENT = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("apk_sd", T.DoubleType()),
        T.StructField("apk_smp", T.DoubleType()),
    ]
)
NET_ENROLMENT = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("apm_sd", T.DoubleType()),
        T.StructField("apm_smp", T.DoubleType()),
    ]
)
PRIMARY_SCHOOLS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("schools_sd", T.IntegerType()),
        T.StructField("teachers_sd", T.IntegerType()),
        T.StructField("pupils_sd", T.IntegerType()),
    ]
)
JUNIOR_SCHOOLS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("schools_smp", T.IntegerType()),
        T.StructField("teachers_smp", T.IntegerType()),
        T.StructField("pupils_smp", T.IntegerType()),
    ]
)
PRIMARY_LABS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("regency", T.StringType()),
        T.StructField("status_sekolah", T.StringType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)
JUNIOR_LAB_WIDTH = 12
JUNIOR_LABS = T.StructType(
    [T.StructField(f"_c{i}", T.StringType()) for i in range(JUNIOR_LAB_WIDTH)]
)
REGION_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("canonical", T.StringType()),
    ]
)

# Names of the twelve positional fields of the junior laboratory export, in order.
JUNIOR_LAB_NAMES = [
    "period",
    "region",
    "region_code",
    "regency",
    "regency_code",
    "school_status",
    "good",
    "light_damage",
    "medium_damage",
    "heavy_damage",
    "damaged_total",
    "total",
]

# Status label of a public-plus-private subtotal row in the laboratory reports.
SUBTOTAL_STATUS = "Negeri dan Swasta"

# Reporting period of the junior laboratory export that the study uses.
JUNIOR_LAB_PERIOD = 2024

SILVER = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("apk_sd", T.DoubleType()),
        T.StructField("apk_smp", T.DoubleType()),
        T.StructField("apm_sd", T.DoubleType()),
        T.StructField("apm_smp", T.DoubleType()),
        T.StructField("schools_sd", T.IntegerType()),
        T.StructField("teachers_sd", T.IntegerType()),
        T.StructField("pupils_sd", T.IntegerType()),
        T.StructField("schools_smp", T.IntegerType()),
        T.StructField("teachers_smp", T.IntegerType()),
        T.StructField("pupils_smp", T.IntegerType()),
        T.StructField("lab_sd", T.LongType()),
        T.StructField("lab_smp", T.DoubleType()),
    ]
)

# The six ratio indicators appended to silver to make gold, in gold order.
RATIOS = [
    Ratio("teachers_sd_per_1000_pupils", "teachers_sd", "pupils_sd", 1000.0),
    Ratio("teachers_smp_per_1000_pupils", "teachers_smp", "pupils_smp", 1000.0),
    Ratio("labs_sd_per_100_schools", "lab_sd", "schools_sd", 100.0),
    Ratio("labs_smp_per_100_schools", "lab_smp", "schools_smp", 100.0),
    Ratio("pupils_sd_per_school", "pupils_sd", "schools_sd", 1.0),
    Ratio("pupils_smp_per_school", "pupils_smp", "schools_smp", 1.0),
]

GOLD = T.StructType(
    SILVER.fields + [T.StructField(r.name, T.DoubleType()) for r in RATIOS]
)

ENROLMENT_FEATURES = ["apk_sd", "apk_smp", "apm_sd", "apm_smp"]

# The ten clustering features, in the fixed order of the feature vector.
FEATURES = ENROLMENT_FEATURES + [r.name for r in RATIOS]

KEY = "region"
