"""Schema definitions for locomotive logs."""

# Channel names from the on-board loggers, lowercased. Every channel is a 32-bit float.
GPS_CHANNELS = ("latitude", "longitude", "altitude", "gpsspeed")
MOTOR_CHANNELS = (
    "xtempmotor1_1",
    "xtempmotor1_2",
    "xtempmotor2_1",
    "xtempmotor2_2",
    "xtempmotor3_1",
    "xtempmotor3_2",
)
TRANSFORMER_OIL_CHANNELS = (
    "xatmp1oeltr_1",
    "xatmp1oeltr_2",
    "xatmp2oeltr_1",
    "xatmp2oeltr_2",
)
CONVERTER_OIL_CHANNELS = (
    "xatmp1oelsr_1",
    "xatmp1oelsr_2",
    "xatmp2oelsr_1",
    "xatmp2oelsr_2",
)
CURRENT_CHANNELS = ("xuprim_1", "xiprim_1", "xaibur")
PRESSURE_CHANNELS = (
    "xadrucktr_1",
    "xadrucktr_2",
    "xadrucksr_1",
    "xadrucksr_2",
    "xprautobkln",
    "xpressurecv_1",
    "xpressurecv_2",
)
COUNTER_CHANNELS = (
    "xenergkwh_plus",
    "xenergkwh_minus",
    "odometerk",
    "odometerm",
    "odometerg",
)
DRIVE_CHANNELS = ("xu_battery", "xspeedloco", "xte_be_loco")

CHANNELS = (
    *GPS_CHANNELS,
    *MOTOR_CHANNELS,
    *TRANSFORMER_OIL_CHANNELS,
    *CONVERTER_OIL_CHANNELS,
    *CURRENT_CHANNELS,
    *PRESSURE_CHANNELS,
    *COUNTER_CHANNELS,
    *DRIVE_CHANNELS,
)

DECLARED_TYPES = {
    "locoid": "bigint",
    "devicetime": "timestamp_ntz",
    "faultnum": "smallint",
    **dict.fromkeys(CHANNELS, "float"),
}
DECLARED_COLUMNS = tuple(DECLARED_TYPES)

# Base schema of every stored sample, regardless of any undeclared columns in its source file.
SAMPLE_TYPES = {"source_file": "string", "date": "date", **DECLARED_TYPES}
SAMPLE_COLUMNS = tuple(SAMPLE_TYPES)

# Column names reserved by the sample store.
RESERVED_COLUMNS = ("source_file", "date", "lot")

# The types an undeclared column can be stored as, narrowest first.
EXTRA_TYPES = ("tinyint", "bigint", "double", "string")

# An undeclared column may be stored in sibling columns, such as ``notch AS double``. Siblings with
# these two suffixes preserve the source text of numbers that would not round-trip. DECIMAL_TEXT
# is for flags formatted like ``1.0``, which can widen to a double but not to an integer.
SIBLING_SEPARATOR = " AS "
TEXT, DECIMAL_TEXT = "text", "decimal text"
