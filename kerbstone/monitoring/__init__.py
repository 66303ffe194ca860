"""Host monitoring: signals from scraped metrics, alert rules, alert states and notifications."""
