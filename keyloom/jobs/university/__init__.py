"""Jobs over the student, course, teaching and grade data.

A section is one offering of a course, identified by ``course_id``, ``sec_id``, ``semester`` and ``sec_year``.
``teaches`` holds teaching assignments and ``takes`` holds enrolments. Both are entered manually, so they contain
nulls and duplicate rows. Grades range from 0 to 10, and the pass mark is 5.
"""

PASS_MARK = 5
LOWEST_GRADE, HIGHEST_GRADE = 0, 10
VALID_GRADE_CONDITION = f"grade BETWEEN {LOWEST_GRADE} AND {HIGHEST_GRADE}"
