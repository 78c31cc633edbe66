SELECT tconst, format('{:,}', count(*)) AS mentions FROM mentions GROUP BY tconst
