WITH {{decoded}}, {{accepted}}, {{rebuilt}}
SELECT * FROM rebuilt
