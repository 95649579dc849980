"""Jobs that inspect, land and load the files delivered by client organizations."""
