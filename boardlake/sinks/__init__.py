"""Writers: table replacement, registration, idempotent appends and upserts."""
