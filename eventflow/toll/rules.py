"""Fixed texts of the toll domain: rule failures, diagnostic reasons, IO ids."""

REQUIREMENT = "requirement failed: "

# Rule failure messages, as the validation of each identifier reports them.
BOOTH_ID_EMPTY = REQUIREMENT + "Toll booth id is empty"
LICENSE_PLATE_EMPTY = REQUIREMENT + "License plate number is empty"
REGISTRATION_ID_EMPTY = REQUIREMENT + "Vehicle registration id is empty"
# Followed by the parsed value and a closing quote.
EXPIRED_NEGATIVE_PREFIX = REQUIREMENT + "Field 'expired' must be positive but was '"

# Diagnostic reasons of the two joins.
MISSING_EXIT = "Missing TollBoothExit to calculate TotalVehicleTimes"
REGISTRATION_NOT_EXPIRED = "Vehicle registration is not expired"
MISSING_REGISTRATION = "Missing vehicle registration"

# Identifiers of the three input subscriptions in IO diagnostics.
ENTRY_SUBSCRIPTION = "entry-subscription"
EXIT_SUBSCRIPTION = "exit-subscription"
REGISTRATION_SUBSCRIPTION = "vehicle-registration-subscription"
# The table that entry messages are loaded into, for rows that it refuses.
ENTRY_TABLE = "entry-table"

# Parse failure reasons.
INVALID_JSON = "invalid json"
