"""Jobs that compose operators into pipelines from the landing zone to the store."""
