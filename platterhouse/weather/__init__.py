"""Weather API request planning, response parsing and gap detection."""
