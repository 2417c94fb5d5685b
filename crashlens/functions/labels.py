"""Coded label values the crash analyses test against.

Labels in the extracts are compared exactly: case, inner spaces, trailing
spaces and Unicode form all matter.  Placeholder strings such as ``NA`` are
ordinary values, distinct from SQL NULL.
"""

# Licence types that count as a valid driving licence.
LICENSED = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Vehicle makes left out of the make rankings; one space after OTHER.
NO_MAKE = ("NA", "OTHER (EXPLAIN IN NARRATIVE)")

# Body styles left out of the ethnicity analysis; two spaces after OTHER.
NO_BODY = ("NA", "UNKNOWN", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)")

# Ethnicity labels that mean "not known".
NO_ETHNICITY = ("NA", "UNKNOWN")

# Contributing-factor labels that mark alcohol involvement.
ALCOHOL = ("UNDER INFLUENCE - ALCOHOL", "HAD BEEN DRINKING")

# Vehicle damage levels of five and above.
SEVERE_DAMAGE = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

# Financial-responsibility types that show the vehicle was insured.
INSURED = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY", "INSURANCE BINDER")

# Strings the analyses treat as a missing value.
PLACEHOLDERS = ("NA", "UNKNOWN", "NOT REPORTED")

# Makes that tell nothing about the vehicle's maker (used when inferring makes).
UNUSABLE_MAKE = ("NA", "UNKNOWN", "OTHER (EXPLAIN IN NARRATIVE)")

# Person types of the driver of a unit.
DRIVER_TYPES = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")

# Substrings tested case-sensitively in the body style and charge text.
MOTORCYCLE = "MOTORCYCLE"
SPEED = "SPEED"

# Single labels the analyses compare against.
KILLED = "KILLED"
MALE = "MALE"
FEMALE = "FEMALE"
DRIVER = "DRIVER"
NOT_DEPLOYED = "NOT DEPLOYED"
HIT_AND_RUN = "Y"
NO_PROPERTY_DAMAGE = "NONE"
OTHER_STATE = "Other"

# A numeric code hidden in a label column: optional spaces and sign around
# digits with at most one decimal point, e.g. '98', ' 97 ', '-1', '1.5'.
NUMERIC_CODE_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$"
