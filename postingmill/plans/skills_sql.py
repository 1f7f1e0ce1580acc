"""DuckDB reference SQL for the exact skill queries."""

from postingmill.plans.common_sql import (
    CATEGORIZED_SKILLS,
    CLEANED_SKILL,
    HAS_STOP_WORD,
    VALID_JOB_SKILLS,
    IS_SHORT_PHRASE,
    OVERVIEW_CATEGORY,
    SANITIZED_SKILL,
    classify_text,
)

CLASSIFIED_SKILLS = f"""
    SELECT skill, mentions, cleaned, {OVERVIEW_CATEGORY} AS overview_cat,
           CASE WHEN {IS_SHORT_PHRASE} AND NOT {HAS_STOP_WORD} THEN {classify_text("cleaned")} END
               AS detail_cat
    FROM (SELECT skill, count(*) AS mentions, {CLEANED_SKILL} AS cleaned
          FROM job_skills WHERE skill IS NOT NULL GROUP BY skill)
"""

WEEKLY_CATEGORY_SHARE = f"""
    WITH dated AS (
        SELECT job_id, date_trunc('week', date_posted)::DATE AS week,
               count(*) OVER (PARTITION BY week) AS week_jobs
        FROM jobs WHERE date_posted IS NOT NULL
    ),
    shares AS (
        SELECT week, cat, count(DISTINCT job_id) AS postings, postings / max(week_jobs) AS share
        FROM dated JOIN {CATEGORIZED_SKILLS} USING (job_id) GROUP BY week, cat
    )
    SELECT this.*, earlier.share AS previous_share
    FROM shares this LEFT JOIN shares earlier
    ON earlier.cat = this.cat AND earlier.week = this.week - 7
"""

UNCATEGORIZED_WORDS = f"""
    SELECT word, count(DISTINCT job_id) AS postings, count(DISTINCT skill) AS skills
    FROM (SELECT job_id, skill, unnest(string_split({SANITIZED_SKILL}, ' ')) AS word
          FROM {CATEGORIZED_SKILLS} WHERE job_id IS NOT NULL AND skill <> 'nan' AND cat = 'Other')
    WHERE length(word) >= 2 GROUP BY word HAVING postings >= 5
"""

SKILL_DEMAND_SHIFT = f"""
    WITH dated AS (
        SELECT job_id, date_posted >= DATE '2025-07-01' AS recent FROM jobs
        WHERE date_posted BETWEEN DATE '2025-06-01' AND DATE '2025-07-30'
    ),
    counted AS (
        SELECT skill, count(*) FILTER (recent) AS recent_jobs,
               count(*) FILTER (NOT recent) AS earlier_jobs
        FROM {VALID_JOB_SKILLS} JOIN dated USING (job_id) GROUP BY skill HAVING count(*) >= 10
    )
    SELECT *, (recent_jobs / (SELECT nullif(count(*), 0) FROM dated WHERE recent))
              / (nullif(earlier_jobs, 0) / (SELECT count(*) FROM dated WHERE NOT recent))
              AS share_ratio
    FROM counted
"""

SKILL_SALARY_PREMIUM = f"""
    SELECT skill, count(*) AS jobs, avg(pay) AS mean_salary, avg(pay / local_pay) AS pay_ratio
    FROM {VALID_JOB_SKILLS} JOIN (
        SELECT job_id, avg_salary::DOUBLE AS pay, avg(pay) OVER (PARTITION BY location) AS local_pay
        FROM jobs WHERE avg_salary BETWEEN 10000 AND 1000000
    ) USING (job_id)
    GROUP BY skill HAVING count(*) >= 10
"""

TOP_SKILLS_PER_LOCATION = f"""
    SELECT location,
           row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, skill)::INT AS position,
           skill, count(*) AS jobs, count(*) / max(local_jobs) AS share
    FROM {VALID_JOB_SKILLS} JOIN (
        SELECT job_id, location, count(*) OVER (PARTITION BY location) AS local_jobs
        FROM jobs WHERE location IS NOT NULL
    ) USING (job_id)
    GROUP BY location, skill QUALIFY position <= 5
"""

SKILL_PAIRS = f"""
    WITH held AS (SELECT *, count(*) OVER (PARTITION BY skill) AS holders FROM {VALID_JOB_SKILLS})
    SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together,
           a.holders AS jobs_a, b.holders AS jobs_b,
           count(*) * (SELECT count(DISTINCT job_id) FROM held) / (a.holders * b.holders) AS lift
    FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill < b.skill
    GROUP BY a.skill, b.skill, a.holders, b.holders HAVING together >= 5
"""

FREQUENT_SKILL_SETS = f"""
    WITH held AS (
        SELECT *, count(DISTINCT job_id) OVER () AS n, greatest(5, n / 1000) AS needed
        FROM {VALID_JOB_SKILLS} QUALIFY count(*) OVER (PARTITION BY skill) >= needed
    ),
    sets_1 AS (SELECT job_id, [skill] AS members FROM held),
    {",".join(f'''
    sets_{size} AS (
        SELECT job_id, list_append(shorter.members, skill) AS members, held.n
        FROM sets_{size - 1} shorter JOIN held USING (job_id) WHERE skill > shorter.members[-1]
        QUALIFY count(*) OVER (PARTITION BY shorter.members, skill) >= needed
    )''' for size in (2, 3, 4))}
    SELECT array_to_string(members, '|') AS skills, len(members)::INT AS size, count(*) AS jobs,
           count(*) / n AS support
    FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY members, n
"""

SKILL_CENTRALITY = f"""
    WITH RECURSIVE held AS {VALID_JOB_SKILLS},
    links AS (
        SELECT a.skill, b.skill AS neighbour,
               count(*) / sum(count(*)) OVER (PARTITION BY a.skill) AS portion
        FROM held a JOIN held b ON a.job_id = b.job_id AND a.skill <> b.skill
        GROUP BY a.skill, b.skill HAVING count(*) >= 3
    ),
    nodes AS (
        SELECT skill, count(*) AS neighbours, 1 / count(*) OVER () AS even_share
        FROM links GROUP BY skill
    ),
    scores(iteration, skill, even_share, score) AS (
        SELECT 0, skill, even_share, even_share FROM nodes
        UNION ALL
        SELECT iteration + 1, neighbour, even_share, 0.15 * even_share + 0.85 * sum(score * portion)
        FROM scores JOIN links USING (skill) WHERE iteration < 20
        GROUP BY iteration, neighbour, even_share
    )
    SELECT skill, neighbours, score FROM scores JOIN nodes USING (skill) WHERE iteration = 20
"""

SKILLS_IN_BULLETS = f"""
    WITH texts AS (
        SELECT job_id, cleaned, {IS_SHORT_PHRASE} AND NOT {HAS_STOP_WORD} AS short,
               regexp_replace(' ' || cleaned || ' ', '[.]+ ', ' ', 'g') AS padded
        FROM (SELECT DISTINCT job_id, {CLEANED_SKILL} AS cleaned FROM job_skills)
        WHERE job_id IS NOT NULL AND cleaned <> ''
    ), known AS (
        SELECT cleaned, padded FROM texts WHERE short AND cleaned <> 'nan'
        GROUP BY ALL HAVING count(*) >= 5
    ), found AS (
        SELECT k.cleaned, job_id, short FROM known k JOIN texts t USING (cleaned)
        UNION ALL
        SELECT k.cleaned, job_id, short
        FROM known k JOIN texts t ON NOT short AND contains(t.padded, k.padded)
    )
    SELECT cleaned AS skill, count(DISTINCT job_id) FILTER (short) AS listed,
           count(DISTINCT job_id) FILTER (NOT short) AS mentioned,
           count(DISTINCT job_id) AS postings
    FROM found GROUP BY cleaned
"""
