"""Constants of the weather / complaint analysis, kept in one place.

Operators take these as default arguments, so another feed or another set of
segments only needs different arguments, not different code.
"""

# Weather codes that set a flag when found in the text before the first '|'
# of the present-weather field: rain, snow, fog (FZRA counts as rain, FZFG as fog).
WEATHER_CODES = {"rain": "RA", "snow": "SN", "fog": "FG"}

# The five columns that make up a weather condition, in model order.
CONDITION = ["temp", "rain", "snow", "fog", "humidity"]

# Marker characters that flag a suspect reading in the raw weather feed.
TEMP_MARKER = "s"
HUMIDITY_MARKER = "*"

# Hourly slots: minutes of the day rounded to the nearest 60, halves up.
SLOT_MINUTES = 60

# How old a reading may be to stand for the weather at an incident.
ASOF_MINUTES = 180

# Incident years used for modelling (inclusive).
YEAR_RANGE = (2006, 2017)

# Header copies inside the feeds hold the column names as values.
WEATHER_HEADER_STATION = "station"
COMPLAINT_HEADER_DATE = "CMPLNT_FR_DT"

# Offence labels pinned to fixed dictionary codes, applied in this order as swaps.
DICTIONARY_PINS = [("BURGLARY", 3), ("FELONY ASSAULT", 9), ("RAPE", 45)]
# Smallest vocabulary for which the pins are meaningful (largest pinned code + 1).
MIN_DICTIONARY_LABELS = 46

# Named offence segments, each with one exact label; 'overall' covers every incident.
SEGMENT_LABELS = {"burglary": "BURGLARY", "assault": "FELONY ASSAULT", "rape": "RAPE"}
SEGMENTS = ["overall", "burglary", "assault", "rape"]

# The six offences the offence classifier separates.
CLASSIFIER_LABELS = ["BURGLARY", "FELONY ASSAULT", "CRIMINAL MISCHIEF", "MURDER", "RAPE", "ROBBERY"]

# Scenario grid axes: temperature 0..100 by 10, three flags, humidity 10..100 by 10 (880 rows).
GRID_TEMPS = list(range(0, 101, 10))
GRID_HUMIDITIES = list(range(10, 101, 10))

# Features of the quadratic count model, in order; forests use the plain condition.
LINEAR_FEATURES = ["temp", "temp2", "rain", "snow", "fog", "humidity", "humidity2"]
TREE_FEATURES = ["temp", "rain", "snow", "fog", "humidity"]

# Seed of every random split and randomised model.
SEED = 5043

# Upper bound on rows of a table we are willing to broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 << 20
