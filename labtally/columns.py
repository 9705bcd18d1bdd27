"""Readable aliases for the id columns of the surveillance database."""

EVENT = "programstageinstanceid"
PATIENT = "programinstanceid"
UNIT = "organisationunitid"
SITE = "sourceid"
ELEMENT = "dataelementid"
MEASURE = "deid"
OPTION = "categoryoptionid"
OPTION_COMBO = "categoryoptioncomboid"
COMBO = "categorycomboid"
ATTRIBUTE_COMBO = "attributeoptioncomboid"
PERIOD = "periodid"
PERIOD_TYPE = "periodtypeid"
ANTIBIOTIC = "antibioticid"

# A month is identified by its first day.
MONTH = "startdate"

COUNT_KEY = [MEASURE, SITE, MONTH, OPTION_COMBO]
STORED_KEY = [ELEMENT, PERIOD, SITE, OPTION_COMBO, ATTRIBUTE_COMBO]
