"""Business constants shared across jobs."""

# Snapshot date of the extracts and the default run date; every job can override it.
RUN_DAY = "20240614"

# The sales organization of the home market.
HOME_ORGANIZATION = "1000"

# ERP sentinel for a missing date. As a pricing date, it applies a percentage to the current list price.
NO_DATE = "00000000"

# Sentinel end date for an open-ended validity period.
OPEN_END = "99991231"

# Widths of the ERP's zero-padded identifiers.
CUSTOMER_WIDTH = 10
MATERIAL_WIDTH = 18

# Agreement scope tables for suppliers, beneficiaries and territories.
SUPPLIER_SCOPE = "A515"
BENEFICIARY_SCOPE = "A516"
TERRITORY_SCOPE = "A518"

# Routes by which a customer qualifies for an agreement, ordered like a request's eligibility flags.
DIRECT = "Customer"
HIERARCHY = "Hierarchy"
DISTRICT = "COT/District"
OFFICE = "COT/Sales Office"
ROUTES = (DIRECT, HIERARCHY, DISTRICT, OFFICE)
