"""Writers to external stores: key-value hashes, relational tables and hourly text folders."""
